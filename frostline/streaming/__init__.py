"""Structured Streaming jobs over landing files and change events."""
