"""Cleaning, splitting, imputation and outlier removal for listings."""
