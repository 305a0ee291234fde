"""Data sources and sinks: HTTP, landing zones, log-backed tables, catalogs and warehouses."""
