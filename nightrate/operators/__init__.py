"""Domain-agnostic DataFrame operators that take columns and constants as arguments."""
