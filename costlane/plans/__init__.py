"""Batch jobs that read a store, apply operators and publish the result."""
