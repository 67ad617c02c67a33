"""Batch jobs that update stored results incrementally instead of rebuilding them."""
