"""Prediction, segmentation and forecasting models trained on the warehouse tables."""
