"""Gold zone: revenue, product and customer tables for dashboards and models."""
