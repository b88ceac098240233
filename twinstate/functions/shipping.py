"""Python code that runs inside Spark tasks (pandas UDFs, state functions)
is serialized by value, so executors need not have this package installed."""

import sys

from pyspark import cloudpickle

_done = False


def ship_by_value() -> None:
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["twinstate"])
        _done = True
