"""Prediction, forecasting and clustering models trained on issue history."""
