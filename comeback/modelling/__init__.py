"""Training, persistence, tuning and evaluation of the repurchase model."""
