"""Feature engineering that converts prepared listings into model feature vectors."""
