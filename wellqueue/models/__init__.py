"""Trend models, forecasts and classifiers trained on historical field data. All training is distributed."""
