"""Data quality checks and reports for feeds, orders and loads."""
