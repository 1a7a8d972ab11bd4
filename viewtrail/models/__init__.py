"""Forecasts and other models fitted to the tracked videos."""
