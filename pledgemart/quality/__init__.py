"""Data quality checks: column tests, freshness, integrity rules and financial reconciliations."""
