"""Dispatch planning from daily alerts: alert changes, team workload, well visits and visit order."""
