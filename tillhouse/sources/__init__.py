"""Data sources and sinks: the landing folder, raw tables, warehouse and scratch space."""
