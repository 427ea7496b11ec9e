"""Reusable DataFrame transformations: decoding, validation, versioning, aggregation, ordering."""
