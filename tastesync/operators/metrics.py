"""Metrics collected during a write, avoiding a separate Spark job."""

import time
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

_PATIENCE_SECONDS = 5
_POLL_SECONDS = 0.002


class ObservedMetrics:
    """Aggregates observed on a DataFrame. Write ``rows``, then look up each metric by its keyword.

    Distinct aggregates are not supported. Values are exact even if tasks are retried, provided
    there is no shuffle between ``rows`` and the write.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        self._unmeasured = df
        self._aggregates = [expr.alias(name) for name, expr in aggregates.items()]
        self._observation = Observation()
        self.rows = df.observe(self._observation, *self._aggregates)

    def __getitem__(self, name: str) -> Any:
        return self._values[name]

    @cached_property
    def _values(self) -> dict[str, Any]:
        """Wait for the metrics, which Spark reports shortly after the write.

        Falls back to a separate aggregation job if none arrive, e.g. because the write was skipped.
        """
        future = self._observation._jo.future()
        deadline = time.monotonic() + _PATIENCE_SECONDS
        while not future.isCompleted() and time.monotonic() < deadline:
            time.sleep(_POLL_SECONDS)
        if future.isCompleted() and future.value().get().get().length():
            return self._observation.get
        return self._unmeasured.agg(*self._aggregates).first().asDict()
