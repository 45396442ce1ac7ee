"""Pipelines for fuel-economy test records and the miles-per-gallon (MPG) regression model."""
