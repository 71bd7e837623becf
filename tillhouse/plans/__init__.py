"""Batch jobs that write to the warehouse. Each commits atomically and is safe to rerun."""
