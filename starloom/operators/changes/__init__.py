"""Decode a change data capture (CDC) log and replay it into documents, rows and history tables."""
