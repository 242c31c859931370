"""Profiling, deduplication and modelling of landing tables."""
