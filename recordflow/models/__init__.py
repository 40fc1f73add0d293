"""Spark ML models: held-out regression on categorical text fields and usage segments."""
