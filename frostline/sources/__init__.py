"""Readers: warehouse tables in Parquet and raw landing files."""
