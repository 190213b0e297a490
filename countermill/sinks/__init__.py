"""Idempotent catalog table sinks and the CSV export."""
