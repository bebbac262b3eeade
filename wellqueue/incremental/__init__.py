"""Incrementally updated tables. Every merge is idempotent and independent of batch order."""
