"""Values that every task reads, such as fitted models."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of this package; workers need not have the package installed."""
    return spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})


def shared_value(shared: Broadcast):
    """The object in a task; a worker keeps it for the tasks that follow."""
    held = shared.value
    if "value" not in held:
        held["value"] = pickle.loads(held.pop("pickled"))
    return held["value"]
