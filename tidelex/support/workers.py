"""Helpers for running Python code on executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that call them.

    Executors still need NumPy, pandas and PyArrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
