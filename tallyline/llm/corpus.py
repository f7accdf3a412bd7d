"""Shared helpers for corpus operators: table access, document ids and ordering, and word splitting."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.joins import broadcast_if_small
from tallyline.sources.paths import escape_glob, join_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(escape_glob(data_dir), f"{name}.parquet"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout split, the third of all ids excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def decodable_text() -> Column:
    """Return ``text`` that Python can decode: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def split_words(text: Column, gaps: str = "\t\r\n") -> Column:
    """Split on spaces and the delimiters in ``gaps``. A single-character split is much cheaper than a regex."""
    for delimiter in gaps:
        text = F.replace(text, F.lit(delimiter), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), body)[0]


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting any columns with the same names."""
    temp_column = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_column, struct)
    field_names = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], added: Sequence[str]
) -> DataFrame:
    """Apply ``transform`` and drop its ``added`` columns, preserving any columns of ``docs`` with those names."""
    aliases = {
        name: unique_column_name(docs, name.lower())
        for name in docs.columns
        if name.lower() in added
    }
    result = transform(docs.withColumnsRenamed(aliases)).drop(*added)
    return result.withColumnsRenamed({alias: name for name, alias in aliases.items()})


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations``, which must have at most one row per ``doc_id``. Unmatched documents get nulls.

    The documents are not shuffled if the annotations are small enough to broadcast.
    """
    temp_column = unique_column_name(docs, "findings")
    annotation_structs = broadcast_if_small(annotations).select(
        F.struct("*").alias(temp_column)
    )
    joined = docs.join(
        annotation_structs, F.col("doc_id") == F.col(temp_column)["doc_id"], "left"
    )
    return with_struct_fields(joined, F.col(temp_column).dropFields("doc_id")).drop(
        temp_column
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", text)
    return (
        updated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the longest text. All rows with a null id are kept.

    Only the ids and the duplicate rows are shuffled. Ties are broken by row content.
    """
    ids = docs.select("doc_id").filter(F.col("doc_id").isNotNull())
    key = unique_column_name(docs, "shared_id")
    duplicate_ids = broadcast_if_small(
        ids.groupBy(F.col("doc_id").alias(key)).count().filter("count > 1").select(key)
    )
    if duplicate_ids.isEmpty():
        return docs
    join_condition = F.col("doc_id") == F.col(key)
    row = F.col("row")
    duplicates = docs.join(duplicate_ids, join_condition, "left_semi").select(
        F.struct("*").alias("row")
    )
    sort_key = F.struct(F.length(row["text"]), row.cast("string"))
    deduplicated = duplicates.groupBy(row["doc_id"]).agg(
        F.max_by(row, sort_key).alias("row")
    )
    return docs.join(duplicate_ids, join_condition, "left_anti").union(
        deduplicated.select("row.*")
    )


def compute_range_boundaries(docs: DataFrame, n_ranges: int) -> list[int]:
    """Partition the ids into at most ``n_ranges`` ranges with similar row counts and return each one's minimum id."""
    ids = docs.select("doc_id").filter(F.col("doc_id").isNotNull())
    quantiles = ids.approxQuantile(
        "doc_id", [index / n_ranges for index in range(n_ranges)], 0.1 / n_ranges
    )
    ranges = ids.groupBy(
        range_partition_index(
            sorted({min(int(quantile), 2**63 - 1) for quantile in quantiles})
        )
    )
    return sorted(
        row["first_id"]
        for row in ranges.agg(F.min("doc_id").alias("first_id")).collect()
    )


def range_partition_index(lower_bounds: Sequence[int]) -> Column:
    """Binary search ``lower_bounds`` for the index of the range containing ``doc_id``. Null ids map to index 0."""
    bounds_array = F.split(F.lit(" ".join(map(str, lower_bounds or [0]))), " ").cast(
        "array<long>"
    )
    strides = F.lit(
        [2**power for power in range(len(lower_bounds).bit_length(), -1, -1)]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + stride) <= F.col("doc_id"), index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
