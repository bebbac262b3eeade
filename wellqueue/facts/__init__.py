"""Cleaned base tables for all other jobs, with duplicates, restatements and unparseable values resolved."""
