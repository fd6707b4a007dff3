"""Deterministic models for master data matching and demand forecasting."""
