"""Batch jobs that chain operators and publish the result. Each job is safe to rerun."""
