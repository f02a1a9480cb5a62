"""Models that are trained, saved and applied with Spark."""
