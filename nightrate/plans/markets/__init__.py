"""Per-market feature engineering and price models."""
