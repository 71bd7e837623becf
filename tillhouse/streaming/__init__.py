"""Streaming jobs that update warehouse tables as raw rows arrive.

Late data is accepted for any week, so there are no watermarks and state can't be left to expire
in a state store. Instead, state is kept in warehouse tables and committed with each batch.
"""
