"""Cache models so that each Python worker builds them once and reuses them across tasks."""

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Model]
) -> Callable[[], Model]:
    """Return a getter for use in tasks that calls ``factory`` once per worker and caches the model.

    The model is cached in the worker's copy of a broadcast, which lives as long as tasks use it.
    """
    cache = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_model() -> Model:
        if "model" not in cache.value:
            cache.value["model"] = pickle.loads(cache.value["build"])()
        return cache.value["model"]

    return get_model
