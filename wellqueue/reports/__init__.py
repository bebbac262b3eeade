"""Historical field analyses and coverage audits for the daily rules."""
