"""As-of (point-in-time) join: match each row to the latest row of another table at or before its time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.history import last_before, scan_history


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its ``time_col``.

    The match is added as the struct ``output_col``, which is null if there is no match. Null join keys
    and times never match. ``id_cols`` must uniquely identify the rows of ``left``, and ``tiebreak_cols``
    must order the distinct rows of ``right`` that share a key and a time.

    Both tables are unioned into one history per key, and the latest ``right`` row is forward-filled.
    This avoids the row explosion of a range join, and hot keys are split into slices.
    """
    renames = {
        column: f"_offered_{column}"
        for column in right.columns
        if column not in (*keys, time_col)
    }
    right_df = (
        right.dropna(subset=[*keys, time_col])
        .withColumnsRenamed(renames)
        .withColumn("_is_left", F.lit(False))
    )
    unioned = left.withColumn("_is_left", F.lit(True)).unionByName(
        right_df, allowMissingColumns=True
    )
    order = [
        time_col,
        "_is_left",
        *(renames.get(column, column) for column in tiebreak_cols),
        *id_cols,
    ]

    # Build the struct when the materialized history is read back, to avoid storing values twice.
    right_fields = {column: F.col(alias) for column, alias in renames.items()}
    right_fields[time_col] = F.col(time_col).cast(right.schema[time_col].dataType)
    right_struct = F.struct(
        *(
            right_fields[column].alias(column)
            for column in right.columns
            if column not in keys
        )
    )
    is_right = ~F.col("_is_left")
    scans = {output_col: last_before(F.when(is_right, right_struct))}
    scanned = scan_history(
        unioned, keys, order, store=True, has_values=is_right, **scans
    )
    return scanned.filter("_is_left").select(*left.columns, output_col)
