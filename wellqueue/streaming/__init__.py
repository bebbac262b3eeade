"""Structured Streaming jobs that update stored tables as new log records arrive.

Field data can arrive days late and device clocks can be off by years, so no job sets a watermark: late rows update
the stored results instead of being dropped. History is therefore kept in tables; the only streaming state is one row
per meter.
"""
