"""Prediction and clustering models built on warehouse data."""
