"""Spark jobs that turn JSON order feeds into versioned bronze, silver and gold tables."""
