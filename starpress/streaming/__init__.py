"""Continuous and incremental loads of the facts."""
