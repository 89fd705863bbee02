"""Training, versioning, scoring and evaluating the fraud classifier."""
