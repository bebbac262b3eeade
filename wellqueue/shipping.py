"""Serialise executor-side Python code with its tasks, so that executors do not need this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Make Spark pickle a module's functions and classes by value rather than by import path."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
