"""Bronze layer: feeds are appended on arrival with ingest metadata, and are validated but not cleaned."""
