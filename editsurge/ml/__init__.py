"""Splits, scalers, metrics and model training on MLlib."""
