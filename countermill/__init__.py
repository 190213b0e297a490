"""Countermill computes KPIs from network element counters in batch and streaming jobs."""
