"""Read-only data quality checks: input profiling, cleaning audits and zone reconciliation."""
