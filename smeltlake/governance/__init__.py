"""PII governance: the masked analyst view, erasure requests and identity resolution."""
