"""Broadcast a model or index so that each executor receives it once."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledByValue:
    """Wrapper that unpickles to its value via cloudpickle. A plain broadcast pickles classes by reference only."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast ``value`` along with the code it uses from this package. The caller must bound its size."""
    return spark.sparkContext.broadcast(_PickledByValue(value))
