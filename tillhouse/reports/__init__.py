"""Dashboard metrics, implemented as functions that take a star schema and return small DataFrames."""
