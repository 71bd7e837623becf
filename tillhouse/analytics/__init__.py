"""Analytics beyond the dashboard: trends, rankings, and bounded-size sketches and samples."""
