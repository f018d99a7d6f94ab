"""Serialisation support for Python code that runs on executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that call them.

    Executors then need NumPy, pandas and Arrow, but not an installation of this package. These
    functions may only use other modules of the package if those are registered too.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
