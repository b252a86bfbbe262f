"""Resample historical data onto a regular time grid and fill its gaps."""
