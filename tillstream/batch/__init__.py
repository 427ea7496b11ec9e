"""Batch jobs that publish messages, merge them into the stored table and rebuild outputs."""
