"""Batch jobs that read inputs, quarantine invalid rows and publish tables. They are safe to interrupt and rerun."""
