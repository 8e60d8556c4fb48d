"""Broadcast variables serialized with cloudpickle, so that their code is shipped to the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_cloudpickle(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a function or an object from this package, serialized the same way as a task closure.

    A regular broadcast pickles classes and functions by reference, which fails for lambdas and on executors that do not
    have this library installed.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
