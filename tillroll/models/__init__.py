"""Forecasting, scoring and estimation models, trained on line items aggregated in Spark."""
