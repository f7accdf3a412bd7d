"""Skew-resistant window functions over each key's ordered rows.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in a single task. ``scan_history``
gives the same results, but range-partitions every hot key's history into evenly sized slices:

1. A bounded sample identifies the hot keys and their slice boundaries. It affects only the
   partitioning: every row is scanned, and the result does not depend on the boundaries.
2. The window runs within each slice. This is the only shuffle of the rows.
3. Each slice of a hot key is aggregated to one row. The same window over those rows gives each
   slice its carry-in value. A boundary is the last row of its slice, so a scan that looks back
   only one row needs only the boundary rows.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column
from tallyline.operators.joins import null_safe_join, slice_count
from tallyline.session import temporary_defaults
from tallyline.sources.scratch import materialize_with_metrics

MIN_SLICE_ROWS = 4096

_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Scan:
    """A window function of ``value`` that can be computed slice by slice.

    ``over`` applies it to the rows of a slice, and again to the slices of a key. ``sum_up`` reduces
    a slice to one value, given an aggregate returning its last non-null value. ``join`` combines
    the result within a slice with its carry-in value, which is null for a key that was not split.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    sum_up: Callable[[Column, Callable[[Column], Column]], Column]
    join: Callable[[Column, Column], Column]
    needs_whole_slices: bool = True


def previous(column: str) -> Scan:
    """Build a scan for the previous row's value, or null for a key's first row. The column must have no nulls."""
    return replace(last_before(column), needs_whole_slices=False)


def last_before(value: ColumnOrName) -> Scan:
    """Build a scan for the last non-null value in the preceding rows, or null if there is none."""
    return Scan(
        as_column(value),
        over=lambda column, window: F.last(column, ignorenulls=True).over(
            _before(window)
        ),
        sum_up=lambda column, last_non_null: last_non_null(column),
        join=F.coalesce,
    )


def max_before(value: ColumnOrName) -> Scan:
    """Build a scan for the maximum over the preceding rows, or null if there is none."""
    return Scan(
        as_column(value),
        over=lambda column, window: F.max(column).over(_before(window)),
        sum_up=lambda column, _: F.max(column),
        join=F.greatest,
    )


def sum_before(value: ColumnOrName) -> Scan:
    """Build a scan for the sum over the preceding rows, or 0 if there are none."""
    return Scan(
        as_column(value) * F.col("copies"),
        over=lambda column, window: F.coalesce(
            F.sum(column).over(_before(window)), F.lit(0)
        ),
        sum_up=lambda column, _: F.sum(column),
        join=lambda slice_sum, carry: slice_sum + F.coalesce(carry, F.lit(0)),
    )


def sum_over_key(value: ColumnOrName) -> Scan:
    """Build a scan for the sum over all rows of the key."""
    return Scan(
        as_column(value) * F.col("copies"),
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        sum_up=lambda column, _: F.sum(column),
        join=lambda slice_sum, carry: F.coalesce(carry, slice_sum),
    )


def scan_history(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    backwards: bool = False,
    store: bool = False,
    has_values: Column | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan over each key's rows sorted by ``order``, descending if ``backwards``.

    Without keys the whole table is one history. Rows that tie in ``order`` must be exact duplicates.
    They are deduplicated to one row, with their count in the added ``copies`` column. Duplicates
    cannot be split across slices, so if they overflow a slice they are aggregated before the shuffle.

    ``df`` is read up to four times, which suits only a plain table scan. With ``store`` it is computed
    once, counted and sampled as it is materialized, and read back at most twice. If all scan values
    are null except where ``has_values`` is true, only those rows are read to aggregate the slices.
    """
    if not keys:
        # Catalyst would constant-fold a literal key and turn the joins below into nested loop joins.
        keyed = df.withColumn("_whole", F.hash(*order) % 1)
        result = scan_history(
            keyed,
            ["_whole"],
            order,
            backwards=backwards,
            store=store,
            has_values=has_values,
            **scans,
        )
        return result.drop("_whole")

    direction = F.desc if backwards else F.asc
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*map(direction, order))

    def scan_slices(rows: DataFrame) -> DataFrame:
        scan_columns = {
            name: scan.over(scan.value, slice_window) for name, scan in scans.items()
        }
        n_preceding = F.coalesce(F.sum("copies").over(_before(slice_window)), F.lit(0))
        dedup_columns = {
            "_is_first_copy": F.row_number().over(slice_window)
            == F.rank().over(slice_window),
            "_n_copies": F.sum("copies").over(slice_window) - n_preceding,
        }
        deduplicated = rows.withColumns(scan_columns | dedup_columns).filter(
            "_is_first_copy"
        )
        return deduplicated.withColumn("copies", F.col("_n_copies")).drop(
            *dedup_columns
        )

    df, sample = _materialize_sampled(df) if store else (df, _Sample(df, 1, df.count()))
    unit_count_rows = _with_unit_counts(df)
    boundaries = _find_slice_boundaries(sample, keys, order, backwards)
    if boundaries is None:
        return scan_slices(unit_count_rows.withColumn("_slice", F.lit(0))).drop(
            "_slice"
        )

    rows = (
        df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        if boundaries.piled
        else unit_count_rows
    )
    rows = scan_slices(boundaries.assign(rows, "left"))
    # Hot keys have at most twice as many slices as boundaries, which limits the size of this broadcast.
    rows = null_safe_join(
        rows,
        _compute_slice_carries(unit_count_rows, boundaries, scans, has_values),
        [*keys, "_slice"],
        broadcast=True,
    )
    merged_columns = {
        name: scan.join(F.col(name), F.col(f"_carried_{name}"))
        for name, scan in scans.items()
    }
    return rows.withColumns(merged_columns).drop(
        "_slice", *(f"_carried_{name}" for name in scans)
    )


def _with_unit_counts(df: DataFrame) -> DataFrame:
    return df.withColumn("copies", F.lit(1).cast("long"))


def _compute_slice_carries(
    rows: DataFrame,
    boundaries: "_Cuts",
    scans: dict[str, Scan],
    has_values: Column | None,
) -> DataFrame:
    """For each slice of a hot key, compute each scan's carry-in value from the key's other slices."""

    def last_non_null(column: Column) -> Column:
        sort_key = F.when(column.isNotNull(), F.struct(*boundaries.order))
        return (
            F.min_by(column, sort_key)
            if boundaries.backwards
            else F.max_by(column, sort_key)
        )

    if not any(scan.needs_whole_slices for scan in scans.values()):
        hot_rows = boundaries.slice_ends()
    elif has_values is None:
        hot_rows = boundaries.assign(rows, "inner")
    else:
        # A slice with no values still needs a row to receive its carry-in value.
        hot_rows = boundaries.assign(rows.filter(has_values), "inner").unionByName(
            boundaries.slices(), allowMissingColumns=True
        )
    key_window = Window.partitionBy(*boundaries.keys).orderBy(
        F.desc("_slice") if boundaries.backwards else "_slice"
    )
    carry_scans = {f"_carried_{name}": scan for name, scan in scans.items()}
    return (
        hot_rows.groupBy(*boundaries.keys, "_slice")
        .agg(
            *(
                scan.sum_up(scan.value, last_non_null).alias(name)
                for name, scan in carry_scans.items()
            )
        )
        .withColumns(
            {
                name: scan.over(F.col(name), key_window)
                for name, scan in carry_scans.items()
            }
        )
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class _Cuts:
    """Sorted slice boundaries for each hot key: about ``slice_count`` in total, regardless of the input."""

    by_key: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    backwards: bool
    most_per_key: int
    piled: bool

    def slices(self) -> DataFrame:
        """Return the key and index of every slice."""
        return self.by_key.select(
            *self.keys,
            F.explode(F.sequence(F.lit(0), F.array_size("_cuts"))).alias("_slice"),
        )

    def slice_ends(self) -> DataFrame:
        """Return each slice's boundary row, with a null placeholder for each key's final slice, which has none."""
        final_slice = F.lit(0) if self.backwards else F.array_size("_cuts")
        end_rows = self.assign(self.by_key.select(F.inline("_rows")), "inner")
        return end_rows.unionByName(
            self.by_key.select(*self.keys, final_slice.alias("_slice")),
            allowMissingColumns=True,
        )

    def assign(self, rows: DataFrame, how: str) -> DataFrame:
        """Add ``_slice``, the number of the key's boundaries that sort before the row, by binary search."""
        rows = null_safe_join(
            rows,
            self.by_key.select(*self.keys, "_cuts"),
            self.keys,
            how,
            broadcast=True,
        )
        rows = rows.withColumn("_slice", F.lit(0))
        sorts_before = operator.le if self.backwards else operator.lt
        for bit in reversed(range(self.most_per_key.bit_length())):
            candidate = F.col("_slice") + 2**bit
            is_past_boundary = sorts_before(
                F.get("_cuts", candidate - 1), F.struct(*self.order)
            )
            rows = rows.withColumn(
                "_slice", F.when(is_past_boundary, candidate).otherwise(F.col("_slice"))
            )
        return rows.drop("_cuts")


@dataclass(frozen=True)
class _Sample:
    """A random sample, with sampling fraction ``share``, of a table of ``n_rows`` rows."""

    rows: DataFrame
    share: float
    n_rows: int


def _materialize_sampled(df: DataFrame) -> tuple[DataFrame, _Sample]:
    """Materialize and count ``df``, with the largest sample ``_find_slice_boundaries`` may need in its own partition."""
    fraction = min(_SAMPLES_PER_SLICE / MIN_SLICE_ROWS, 1)
    flagged = df.withColumn("_is_drawn", F.rand(seed=0) < fraction)
    # With one open writer per output partition, a task does not need to sort its rows first.
    with temporary_defaults(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 3}
    ):
        materialized, metrics = materialize_with_metrics(
            flagged, ["_is_drawn"], rows=F.count("*")
        )
    return materialized.drop("_is_drawn"), _Sample(
        materialized.filter("_is_drawn").drop("_is_drawn"), fraction, metrics["rows"]
    )


def _find_slice_boundaries(
    sample: _Sample, keys: Sequence[str], order: Sequence[str], backwards: bool
) -> _Cuts | None:
    """Select every 32nd sampled row of a key as a boundary. Keys smaller than one slice are not split."""
    df = _with_unit_counts(sample.rows)
    n_rows = sample.n_rows
    spark = df.sparkSession
    if n_rows <= MIN_SLICE_ROWS:
        return None
    rows_per_slice = max(n_rows // slice_count(spark), MIN_SLICE_ROWS)
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    boundaries_df = (
        df.sample(fraction=samples_per_slice / rows_per_slice / sample.share, seed=0)
        .withColumn(
            "_nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(F.col("_nth") % samples_per_slice == 0)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_set(F.struct(*order))).alias("_cuts"),
            F.collect_list(F.struct(*df.columns)).alias("_rows"),
        )
    )
    table = boundaries_df.toArrow()
    if table.num_rows == 0:
        return None
    n_distinct = [len(boundaries) for boundaries in table["_cuts"]]
    has_duplicates = n_distinct != [len(rows) for rows in table["_rows"]]
    return _Cuts(
        spark.createDataFrame(table, boundaries_df.schema),
        keys,
        order,
        backwards,
        max(n_distinct),
        has_duplicates,
    )
