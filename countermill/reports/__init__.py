"""Batch reports on KPIs, feed quality and the network."""
