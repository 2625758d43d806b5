"""Forecasting models: fitted per series in parallel tasks, or pooled over all series."""
