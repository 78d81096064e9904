"""Load raw CSV exports into typed tables."""
