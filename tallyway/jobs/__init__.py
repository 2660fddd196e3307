"""Batch jobs that read from paths, quarantine invalid input and publish results atomically."""
