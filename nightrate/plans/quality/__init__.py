"""Data profiling, quality checks and audits for the inputs and each downstream stage."""
