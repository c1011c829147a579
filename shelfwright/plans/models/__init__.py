"""Forecasting, scoring and recommendation models trained on historical shop data."""
