"""Warehouse models, defined as DataFrame transformations that do not read or write tables."""
