"""Training, persistence, scoring and evaluation of fraud models."""
