"""Customer and item features, labels and category codes."""
