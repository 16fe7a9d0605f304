"""Data quality rule logs, alerts, profiling and audits for the source feeds."""
