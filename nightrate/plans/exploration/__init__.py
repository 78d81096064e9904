"""Summary statistics for exploratory price plots, computed from training listings only."""
