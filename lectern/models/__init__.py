"""Forecasting and recommendation models, trained and scored with Spark ML."""
