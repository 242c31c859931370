"""Batch jobs that read inputs, run operators and commit tables. Every job is safe to rerun."""
