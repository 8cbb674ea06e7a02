"""Batch jobs over warehouse tables and landing files."""
