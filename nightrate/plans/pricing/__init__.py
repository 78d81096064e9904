"""Training, comparing, tuning and applying nightly price models."""
