"""Batch jobs that take paths, keep state between runs and write results."""
