"""Spark MLlib models trained on the engineered features."""
