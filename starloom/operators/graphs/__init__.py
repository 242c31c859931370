"""Graph operators for foreign keys, reporting hierarchies and duplicate records."""
