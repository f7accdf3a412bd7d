"""Item identification: description history and fuzzy matching of mistyped item ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.words import ascii_lower
from tallyline.inventory.feed import EVENT_ORDER
from tallyline.operators.history import previous, scan_history, sum_before, sum_over_key
from tallyline.sources.outputs import validate_outputs
from tallyline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    store,
)

_NO_DELETION = -1


def build_description_history(feed: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD) of item descriptions, with one row per version.

    A version is a run of consecutive readings, in event order, with the same description, ignoring
    leading and trailing spaces and ASCII case. It uses the spelling of its first reading and is valid
    until the next version starts. Readings missing an item id, event time or description are dropped,
    and redelivered readings are deduplicated.
    """
    readings = (
        feed.select("item_id", *EVENT_ORDER, "description")
        .dropna()
        .filter(F.trim("description") != "")
    )
    normalized_description = _normalize_text("description")
    one = F.lit(1)
    indexed_readings = scan_history(
        materialize(readings.distinct()).withColumn("name", normalized_description),
        ["item_id"],
        EVENT_ORDER,
        old_name=previous("name"),
        start=sum_before(one),
        total=sum_over_key(one),
    )
    changes = indexed_readings.filter(~F.col("name").eqNullSafe(F.col("old_name")))
    versions = scan_history(
        materialize(
            changes.select("item_id", "start", "total", "description", "event_time")
        ),
        ["item_id"],
        ["start"],
        backwards=True,
        valid_to=previous("event_time"),
        end=previous("start"),
        n_later=sum_before(one),
        n_versions=sum_over_key(one),
    )
    return versions.select(
        "item_id",
        (F.col("n_versions") - F.col("n_later")).alias("version_no"),
        "description",
        F.col("event_time").alias("valid_from"),
        "valid_to",
        (F.coalesce("end", "total") - F.col("start")).alias("n_readings"),
    )


def write_description_history(feed: DataFrame, output_path: str) -> DataFrame:
    """Write the result of ``build_description_history`` as Parquet, overwriting existing output, and return it."""
    validate_outputs(feed.sparkSession, [output_path])
    with scratch_scope():
        return store(build_description_history(feed), output_path)


def suggest_item_ids(counts: DataFrame, register: DataFrame) -> DataFrame:
    """Fuzzy-match each unregistered ``item_id`` in ``counts`` against the register, and report its ``n_lines``.

    Ids are compared ignoring leading and trailing spaces and ASCII case. ``match_distance`` is the
    Levenshtein distance to the closest registered id if that is 0 or 1, and null otherwise.
    ``suggested_id`` is set only when ``n_candidates``, the number of ids at that distance, is 1.

    The join keys are hashes of each id and its single-character deletions, so only similar ids are compared.
    """
    line_counts = counts.groupBy("item_id").agg(F.count("*").alias("n_lines"))
    unmatched, unmatched_metrics = materialize_with_metrics(
        line_counts.join(register, "item_id", "left_anti").withColumn(
            "own", _normalize_text("item_id")
        ),
        longest=F.max(F.length("own")),
    )
    candidates, candidate_metrics = materialize_with_metrics(
        register.groupBy(_normalize_text("item_id").alias("other"))
        .agg(F.count("*").alias("n_ids"), F.min("item_id").alias("registered_id"))
        .filter(F.length("other") <= (unmatched_metrics["longest"] or 0) + 1),
        longest=F.max(F.length("other")),
    )
    unmatched_id = F.col("own")
    candidate_id = F.col("other")
    unmatched_join_keys = F.concat(
        F.array(F.xxhash64(F.lit(_NO_DELETION), unmatched_id)),
        _map_char_positions(
            unmatched_id,
            lambda pos: F.xxhash64(
                F.lit(_NO_DELETION), _delete_char_at(unmatched_id, pos)
            ),
        ),
        _map_char_positions(
            unmatched_id,
            lambda pos: F.xxhash64(pos, _delete_char_at(unmatched_id, pos)),
        ),
        _map_char_positions(unmatched_id, lambda pos: F.xxhash64(pos, unmatched_id)),
    )
    candidate_join_keys = F.concat(
        F.array(F.xxhash64(F.lit(_NO_DELETION), candidate_id)),
        _map_char_positions(
            candidate_id,
            lambda pos: F.xxhash64(pos, _delete_char_at(candidate_id, pos)),
        ),
    )
    best_matches = (
        unmatched.filter(
            F.length(unmatched_id) <= (candidate_metrics["longest"] or 0) + 1
        )
        .withColumn("meeting", F.explode(unmatched_join_keys))
        .join(
            candidates.withColumn("meeting", F.explode(candidate_join_keys)), "meeting"
        )
        .select(
            "item_id",
            "registered_id",
            "n_ids",
            F.levenshtein(unmatched_id, candidate_id, 1).alias("match_distance"),
        )
        .filter("match_distance >= 0")
        .distinct()
        .groupBy("item_id", "match_distance")
        .agg(
            F.sum("n_ids").alias("n_ids"), F.min("registered_id").alias("registered_id")
        )
        .groupBy("item_id")
        .agg(F.min(F.struct("match_distance", "n_ids", "registered_id")).alias("best"))
    )
    return unmatched.join(best_matches, "item_id", "left").select(
        "item_id",
        "n_lines",
        "best.match_distance",
        F.coalesce("best.n_ids", F.lit(0)).alias("n_candidates"),
        F.when(F.col("best.n_ids") == 1, F.col("best.registered_id")).alias(
            "suggested_id"
        ),
    )


def _normalize_text(column_name: str) -> Column:
    return ascii_lower(F.trim(column_name))


def _map_char_positions(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each 1-based character position in ``text``, including the position past the end."""
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), func)


def _delete_char_at(text: Column, pos: Column) -> Column:
    return F.overlay(text, F.lit(""), pos, F.lit(1))
