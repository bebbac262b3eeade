"""Intermediate results of the daily job, for debugging why a well did or did not get an alert."""
