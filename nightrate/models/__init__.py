"""Regression on Spark: training, scoring, feature ranking and hyperparameter tuning."""
