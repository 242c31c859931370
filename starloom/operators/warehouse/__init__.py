"""Build and validate dimensions, calendars and fact tables."""
