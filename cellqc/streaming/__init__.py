"""Incremental jobs over arriving matrix entries."""
