"""Operators for language-model training corpora: dedup, mixing, tokens, filters and formatting on Spark."""
