"""Exact top-k search by inner product over integer vectors.

Vectors are partitioned into shards and queries into blocks, both of bounded size. A task takes
one shard and one block, builds a ``BallTree`` and searches it by branch and bound. Each query searches
the shards in rounds of increasing size, carrying its current k-th best score into the next round as a
lower bound for pruning the remaining shards. Nothing is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column
from tallyline.llm.ball_tree import NO_SCORE, BallTree, BestMatches
from tallyline.llm.tasks import list_offsets
from tallyline.sources.scratch import (
    IterationStore,
    materialize_with_metrics,
    scratch_scope,
)

SHARD_COMPONENTS = 2**22
BLOCK_QUERIES = 2**14

_WAVE_GROWTH = 16
_MATCHES = "query_id long, vec_id long, score long"


def quantize(vector: ColumnOrName, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or not finite."""
    components = as_column(vector).cast("array<double>")
    is_finite = F.forall(components, lambda value: F.abs(value) < math.inf)
    return F.when(
        is_finite, F.transform(components, lambda value: F.floor(value * scale))
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10, *, skip_own_id: bool = False
) -> DataFrame:
    """Return each query's top ``k`` vectors (all if fewer exist) as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. Ranks start at 1 and ties are broken by the
    smaller id. ``skip_own_id`` excludes the vector with the same id as the query.

    Rows with a null id, vector or component are dropped. Duplicate ids are deduplicated by keeping the
    greatest vector. Shorter vectors are zero-padded, and scores saturate at the 64-bit limit.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = vectors.sparkSession
    iteration_store = IterationStore(spark)
    with scratch_scope():
        (queries, query_metrics), (vectors, vector_metrics) = _prepare_vectors(
            queries
        ), _prepare_vectors(vectors)
        width = max(query_metrics["width"] or 1, vector_metrics["width"] or 1)
        rows_per_shard = max(SHARD_COMPONENTS // width, 1)
        n_shards = max(
            math.ceil(vector_metrics["rows"] / rows_per_shard),
            spark.sparkContext.defaultParallelism,
        )
        top_k = _select_top_k(spark.createDataFrame([], _MATCHES).limit(0), k)
        n_searched = 0
        while n_searched < n_shards:
            offsets = range(
                n_searched, min(max(n_searched * _WAVE_GROWTH, 1), n_shards)
            )
            queries_per_shard = query_metrics["rows"] * len(offsets) / n_shards
            n_blocks = max(
                math.ceil(queries_per_shard / min(rows_per_shard, BLOCK_QUERIES)), 1
            )
            lower_bounds = top_k.where(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            tiles = _cogroup_tiles(
                queries.join(lower_bounds, "vec_id", "left"),
                vectors,
                offsets,
                n_shards,
                n_blocks,
            )
            hits = tiles.applyInArrow(
                lambda block, shard: _search_tile(block, shard, width, k, skip_own_id),
                _MATCHES,
            )
            top_k = iteration_store.store(
                _select_top_k(top_k.drop("rank").union(hits), k)
            )
            n_searched = offsets.stop
    return top_k


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, dict[str, int | None]]:
    rows = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    valid_rows = rows.where(F.forall("vector", lambda value: value.isNotNull()))
    deduplicated = valid_rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return materialize_with_metrics(
        deduplicated, rows=F.count("*"), width=F.max(F.size("vector"))
    )


def _cogroup_tiles(
    queries: DataFrame, vectors: DataFrame, offsets: range, n_shards: int, n_blocks: int
) -> PandasCogroupedOps:
    """Cogroup each shard with its query blocks. A query searches the shards at ``offsets`` from its id's hash shard."""
    hash_shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
    routed = queries.withColumn(
        "visit", F.explode(F.sequence(F.lit(offsets[0]), F.lit(offsets[-1])))
    ).withColumns(
        {
            "shard": (hash_shard + F.col("visit")) % n_shards,
            "block": F.pmod(F.xxhash64("vec_id", "visit"), F.lit(n_blocks)).cast("int"),
        }
    )
    shards = vectors.withColumn("shard", hash_shard).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    return routed.groupBy("shard", "block").cogroup(shards.groupBy("shard", "block"))


def _search_tile(
    block: pa.Table, shard: pa.Table, width: int, k: int, skip_own_id: bool
) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    top_k = BestMatches(block["floor"].fill_null(NO_SCORE).to_numpy(), k)
    if block.num_rows and shard.num_rows:
        tree = BallTree(shard["vec_id"].to_numpy(), _to_matrix(shard, width))
        tree.search(_to_matrix(block, width), query_ids if skip_own_id else None, top_k)
    is_match = top_k.scores != NO_SCORE
    return pa.table(
        {
            "query_id": query_ids[is_match.nonzero()[0]],
            "vec_id": top_k.ids[is_match],
            "score": top_k.scores[is_match],
        }
    )


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < np.diff(list_offsets(vectors))[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
