"""Readers for input tables and raw files, and storage for job output tables."""
