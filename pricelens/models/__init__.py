"""Estimation and prediction models. All data processing runs in Spark; only model parameters are collected."""
