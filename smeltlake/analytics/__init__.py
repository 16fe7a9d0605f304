"""Reports that read the silver and gold tables."""
