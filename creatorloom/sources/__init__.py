"""Data sources and sinks: landing tables, CSV lists, the warehouse and databases."""
