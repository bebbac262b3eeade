"""Prioritise field work on gas wells with Spark: which wells need attention, how urgently, why and from whom."""

__version__ = "0.1.0"
