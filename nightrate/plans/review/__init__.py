"""Price and model monitoring: price audits, comparable listings and feature drift."""
