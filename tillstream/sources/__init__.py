"""Data sources: the message topic and the stored input tables."""
