"""Estimation and forecasting jobs."""
