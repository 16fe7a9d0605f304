"""Training, scoring and monitoring of the churn and lifetime-value models."""
