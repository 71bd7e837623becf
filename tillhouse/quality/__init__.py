"""Data quality checks on feeds and models for invalid, duplicate, missing, late or outlier data."""
