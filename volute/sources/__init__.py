"""Readers for the telemetry tables, the CSV landing folder and the message topic."""
