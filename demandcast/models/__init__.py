"""Training, persistence and inference for the forecasting models."""
