"""Random-walk centrality on a weighted, directed graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import join_summary
from tallyline.session import shuffle_partitions
from tallyline.sources.scratch import (
    IterationStore,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

MIN_HUB_LINKS = 4096

_STEPS_PER_PASS = 4


def random_walk_scores(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_steps: int = 1000,
) -> DataFrame:
    """Compute each ``node``'s ``score``: its stationary probability in a random walk, as in PageRank.

    ``links`` has ``source``, ``target`` and a positive ``weight``. Every node must appear as a
    source; dangling nodes appear with a null target. With probability ``damping`` the walk follows
    a link chosen by weight. Otherwise, or from a dangling node, it teleports to a random node.

    Every score is guaranteed to be within the relative ``tolerance`` of its limit: if an iteration
    changes no score by more than a fraction e of the per-node teleport mass, each score has a
    relative error of at most e before the scores are normalized to sum to 1.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must lie in [0, 1), not {damping}")
    checkpoints = IterationStore(links.sparkSession)
    with scratch_scope():
        return _iterate_until_converged(
            links, checkpoints, damping, tolerance, max_steps
        )


def _iterate_until_converged(
    links: DataFrame,
    checkpoints: IterationStore,
    damping: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    scores, transitions, graph_stats = _prepare_graph(links)
    if graph_stats["nodes"] == 0:
        return checkpoints.store(scores.select("node", "score"))
    metrics = graph_stats
    for _ in range(0, max_steps, _STEPS_PER_PASS):
        # Matching the teleport mass to the current total avoids many iterations of the total converging.
        teleport_mass = (metrics["total"] - damping * metrics["linked"]) / graph_stats[
            "nodes"
        ]
        scores = scores.withColumn("score", F.col("score") / teleport_mass)
        for _ in range(_STEPS_PER_PASS):
            scores = _propagate_scores(
                scores, transitions, damping, salted=graph_stats["hubs"] > 0
            )
        max_delta = F.max(F.abs(F.col("score") - F.col("old_score")))
        scores, metrics = checkpoints.store_measured(
            scores, change=max_delta, **_score_totals()
        )
        if metrics["change"] <= tolerance / (2 + tolerance):
            return scores.select(
                "node", (F.col("score") / metrics["total"]).alias("score")
            )
    raise RuntimeError(
        f"the scores did not come within {tolerance} of their limit in {max_steps} steps"
    )


def _score_totals() -> dict[str, Column]:
    return {
        "total": F.sum("score"),
        "linked": F.sum(F.when(F.col("has_links"), F.col("score")).otherwise(0)),
    }


def _prepare_graph(links: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, float]]:
    """Return the nodes with their initial scores, the transitions, and aggregate node statistics.

    A transition is a link with its ``share`` of the node's outgoing weight, or a zero-weight
    self-loop. Self-loops give every node a row in every iteration without an outer join. The links
    of a hub, a node with more links than an average shuffle partition, are salted to avoid skew.
    """
    links, stats = materialize_with_metrics(
        links.withColumnRenamed("source", "node"), links=F.count("*")
    )
    links_per_salt = max(
        stats["links"] / shuffle_partitions(links.sparkSession), MIN_HUB_LINKS
    )
    is_link = F.col("target").isNotNull()
    nodes, stats = materialize_with_metrics(
        links.groupBy("node").agg(
            F.sum(F.when(is_link, F.col("weight"))).alias("out_weight"),
            F.sum("weight").cast("double").alias("score"),
            F.bool_or(is_link).alias("has_links"),
            F.count("*").alias("n_rows"),
            F.ceil(F.count("*") / links_per_salt).alias("n_salts"),
        ),
        nodes=F.count("*"),
        hubs=F.count_if(F.col("n_salts") > 1),
        **_score_totals(),
    )
    weighted = join_summary(links.filter(is_link), nodes, ["node"]).select(
        "node",
        "target",
        F.pmod(F.xxhash64("target"), "n_salts").alias("salt"),
        (F.col("weight") / F.col("out_weight")).alias("share"),
    )
    self_loops = nodes.select(
        "node", F.col("node").alias("target"), F.lit(0), F.lit(0.0)
    )
    # Catalyst would infer this filter for all iterations but the last, which then could not reuse the shuffle.
    return nodes, materialize(weighted.union(self_loops)).filter(is_link), stats


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, damping: float, salted: bool
) -> DataFrame:
    """Run one PageRank iteration, scaled so that the teleport mass is 1 per node.

    The iterations of a pass reuse one shuffle of the transitions. Without hubs, the output scores
    are already partitioned as the next iteration requires.
    """
    if salted:
        scores = scores.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
        )

    def self_loop_value(name: str) -> Column:
        return F.max(F.when(F.col("share") == 0, F.col(name)))

    return (
        transitions.join(
            scores.hint("shuffle_hash"), ["node", "salt"] if salted else ["node"]
        )
        .groupBy(F.col("target").alias("node"))
        .agg(
            (1 + damping * F.sum(F.col("share") * F.col("score"))).alias("score"),
            self_loop_value("score").alias("old_score"),
            self_loop_value("has_links").alias("has_links"),
            self_loop_value("n_salts").alias("n_salts"),
        )
    )
