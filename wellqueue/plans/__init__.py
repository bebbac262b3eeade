"""End-to-end jobs built from the daily rules: the daily run, restart recovery and historical backfill."""
