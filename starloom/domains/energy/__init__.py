"""Hourly grid readings: demand, generation, time series quality, forecasts and a warehouse."""
