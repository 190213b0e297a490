"""Readers for archived tables, CSV lines, topic messages and formula sheets."""
