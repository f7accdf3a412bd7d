"""Named counters and distributions as mergeable aggregates."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

_Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Metrics:
    """Counter and distribution definitions, evaluated on each row.

    A counter sums a number, or counts rows matching a condition, under its own name. An integer
    distribution ``x`` produces ``count_x``, ``sum_x``, ``min_x`` and ``max_x``.
    Nulls are ignored. For empty input, min and max are null and all other metrics are 0.
    """

    counters: Mapping[str, Column] = field(default_factory=dict)
    distributions: Mapping[str, Column] = field(default_factory=dict)

    def with_counters(self, **counters: Column) -> "Metrics":
        return Metrics({**self.counters, **counters}, self.distributions)

    def aggregates(self) -> list[Column]:
        """Return the expressions that compute the metrics over a group's rows."""
        return [
            aggregate(value.cast("long")).alias(name)
            for name, value, aggregate, _ in self._outputs()
        ]

    def totals(self) -> list[Column]:
        """Return the expressions that merge per-group ``aggregates`` into overall totals."""
        return [merge(F.col(name)).alias(name) for name, _, _, merge in self._outputs()]

    def names(self) -> list[str]:
        return [name for name, *_ in self._outputs()]

    def _outputs(self) -> Iterator[tuple[str, Column, _Aggregate, _Aggregate]]:
        for name, value in self.counters.items():
            yield name, value, _sum_or_zero, _sum_or_zero
        for name, value in self.distributions.items():
            yield f"count_{name}", value, F.count, _sum_or_zero
            yield f"sum_{name}", value, _sum_or_zero, _sum_or_zero
            yield f"min_{name}", value, F.min, F.min
            yield f"max_{name}", value, F.max, F.max


def observe(df: DataFrame, metrics: Metrics) -> tuple[DataFrame, Observation]:
    """Collect metrics during the first action on the result; read them with ``Observation.get``.

    Spark counts each task of an action's final stage once, but double-counts an earlier stage
    if it is retried. Call this immediately before the write, with no shuffle in between.
    """
    observation = Observation()
    return df.observe(observation, *metrics.aggregates()), observation


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
