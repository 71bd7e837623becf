"""A weekly retail sales warehouse on Spark that builds a star schema and reports from raw CSVs."""

__version__ = "0.1.0"
