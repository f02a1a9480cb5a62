"""Scheduled runs, exports, work lists for the collector and data-quality monitoring."""
