"""Batch jobs that chain sources, operators and sinks; each is safe for a scheduler to retry."""
