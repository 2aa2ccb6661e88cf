"""Keyed stream analytics on Spark DataFrames.

Running aggregates, time and count windows, windowed top-N, stream joins,
late-data handling and file / Kafka / JDBC input and output for sensor
readings, text lines and message topics.  Every operator is a function from
DataFrame to DataFrame; the jobs in :mod:`tidemark.plans` read the named
tables from a folder and compose those operators.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions and classes of this package that run inside Python workers
    # (pandas functions, stateful processors) are pickled with their code,
    # so executors do not need the package installed to run them.
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import sys
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
