"""Gold tables and reports for analysts."""
