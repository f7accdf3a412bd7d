"""Test the models against reference implementations, synthetic data with known structure, and holdout data."""

import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.functions.times import DAY, timestamp_literal
from tallyline.inventory.forecast import forecast_window_means
from tallyline.inventory.shapes import cluster_seasonal_profiles
from tallyline.inventory.smoothing import WEIGHTS
from tallyline.operators.graph import random_walk_scores
from tallyline.plans import models, sql
from tallyline.plans.vocabulary import WORD_PAIR_COUNT_SQL
from tallyline.plans.words import WORD_COUNT_SQL
from tallyline.sources.scratch import IterationStore
from tallyline.sources.tables import read_table
from tallyline.text.topics import learn_topics
from tests.support import assert_matches_sql, assert_rows, make_df, rows, run_sql

SHAPES_SCHEMA = "item_id int, q1 double, q2 double, q3 double, q4 double"


@pytest.fixture(params=["small_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def smoothing_loss(quantities, weight):
    level, squared_error = float(quantities[0]), 0.0
    for qty in quantities[1:]:
        squared_error += (qty - level) ** 2
        level += weight * (qty - level)
    return squared_error / (len(quantities) - 1)


@pytest.mark.parametrize("in_pieces", [False, True])
def test_smoothing_weights_match_reference_implementation(
    spark, request, tables, in_pieces
):
    if in_pieces:
        request.getfixturevalue("tiny_blocks")
    series_sql = f"""
        WITH {sql.USABLE_CTE}
        SELECT item_id, list(qty ORDER BY {sql.EVENT_ORDER}) FROM (SELECT DISTINCT * FROM usable)
        GROUP BY item_id HAVING count(*) >= 3
    """
    expected = []
    for item_id, quantities in rows(run_sql(tables, series_sql)):
        losses = {weight: smoothing_loss(quantities, weight) for weight in WEIGHTS}
        best_weight = min(
            weight
            for weight in WEIGHTS
            if losses[weight] <= min(losses.values()) * (1 + 1e-9)
        )
        expected.append(
            (item_id, len(quantities), best_weight, losses[best_weight], losses[0.5])
        )
    assert_rows(models.fit_smoothing_weight(spark, tables), expected)


def test_forecast_beats_mean_baseline_on_holdout_window(spark, medium_tables):
    labeled = [
        row[1:]
        for row in rows(models.forecast_window_mean(spark, medium_tables))
        if row[2] is not None
    ]
    baseline, actual, forecast = np.array(labeled).T
    assert len(labeled) >= 100
    assert np.abs(forecast - actual).mean() < 0.7 * np.abs(baseline - actual).mean()


def test_forecast_covers_all_known_items_without_data_leakage(spark, awkward_tables):
    start = models.FORECAST_FROM
    forecast = models.forecast_window_mean(spark, awkward_tables)
    expected_sql = f"""
        WITH {sql.USABLE_CTE}
        SELECT item_id, avg(qty) FILTER (event_time < '{start}') AS baseline_qty,
               avg(qty) FILTER (event_time >= '{start}' AND event_time < '{start + 30 * DAY}') AS actual_qty
        FROM usable GROUP BY item_id HAVING baseline_qty IS NOT NULL
    """
    assert_matches_sql(forecast.drop("forecast_qty"), awkward_tables, expected_sql)
    predicted = rows(forecast.select("item_id", "forecast_qty"))
    assert np.isfinite([value for _, value in predicted]).all()
    history = read_table(spark, awkward_tables, "stock_readings").filter(
        F.col("event_time") < timestamp_literal(start)
    )
    assert_rows(
        forecast_window_means(history, start).select("item_id", "forecast_qty"),
        predicted,
    )


def test_forecast_from_single_old_reading_equals_its_quantity(spark):
    readings = make_df(
        spark,
        [("a", datetime(1970, 1, 1), 7)],
        "item_id string, event_time timestamp_ntz, qty long",
    )
    assert rows(forecast_window_means(readings, datetime(2024, 1, 1))) == [
        ("a", 7, None, 7)
    ]


def test_seasonal_profiles_match_sql(spark, tables):
    mean_exprs = ", ".join(
        f"avg(qty) FILTER (quarter(event_time) = {n}) AS m{n}" for n in range(1, 5)
    )
    expected_sql = f"""
        WITH {sql.USABLE_CTE}, means AS (
            SELECT item_id, {mean_exprs}, (m1 + m2 + m3 + m4) / 4 AS average FROM usable GROUP BY item_id
        )
        SELECT item_id, m1 / average AS q1, m2 / average AS q2, m3 / average AS q3, m4 / average AS q4
        FROM means WHERE average > 0
    """
    assert_matches_sql(
        models.stock_shape_clusters(spark, tables).drop("cluster_id"),
        tables,
        expected_sql,
    )


def test_clusters_converge_and_explain_most_variance(spark, medium_tables):
    result = rows(models.stock_shape_clusters(spark, medium_tables))
    points = np.array([row[1:5] for row in result])
    labels = np.array([row[5] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("offsets", [[], [1.0, 2.0], [1e-3, 2e-3, 1.0, 1e4]])
def test_distinct_profiles_get_separate_clusters_despite_duplicates(spark, offsets):
    points = [
        (item_id, 1 + offset, 1 - offset, 1.0, 1.0)
        for item_id, offset in enumerate([0.0] * 300 + offsets)
    ]
    assignments = {
        (row[1], row[5])
        for row in rows(
            cluster_seasonal_profiles(make_df(spark, points, SHAPES_SCHEMA))
        )
    }
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(offsets) + 1
    )


def assert_random_walk_scores(scores, nodes, edges):
    """Assert that the scores match the random walk's stationary distribution, solved as a linear system."""
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight, *_ in edges:
        weights[node_index[source], node_index[target]] = weight
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    solution = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.ones(len(nodes))
    )
    assert scores == pytest.approx(
        dict(zip(nodes, solution / solution.sum(), strict=True)), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.usefixtures("tiny_slices")
def test_word_centrality(spark, tables):
    vocabulary = [word for word, _ in rows(run_sql(tables, WORD_COUNT_SQL))]
    scores = dict(rows(models.word_centrality(spark, tables)))
    assert_random_walk_scores(
        scores, vocabulary, rows(run_sql(tables, WORD_PAIR_COUNT_SQL))
    )


@pytest.mark.usefixtures("tiny_slices")
def test_random_walk_handles_hub_self_loop_and_cycle(spark):
    edges = [(0, leaf, leaf) for leaf in range(1, 40)] + [
        (1, 1, 1),
        (2, 3, 1),
        (3, 2, 1),
        (4, 0, 1),
    ]
    dangling_nodes = [(node, None, 1) for node in range(5, 41)]
    scores = random_walk_scores(
        make_df(spark, edges + dangling_nodes, "source int, target int, weight int")
    )
    assert_random_walk_scores(dict(rows(scores)), range(41), edges)


def test_random_walk_raises_if_not_converged(spark):
    cycle = make_df(
        spark, [(0, 1, 1), (1, 0, 100)], "source int, target int, weight int"
    )
    with pytest.raises(RuntimeError, match="in 4 steps"):
        random_walk_scores(cycle, max_steps=4)


def test_recovers_synthetic_topics(spark):
    rng = random.Random(2)
    vocabularies = [
        [f"{stem}{letter}" for letter in "abcdefgh"] for stem in ("sea", "farm", "town")
    ]

    def make_text(text_id, vocabulary):
        return [
            (text_id, " ".join(["The", "and", *rng.choices(vocabulary, k=4)]))
            for _ in range(20)
        ]

    lines = [
        line
        for text_id in range(30)
        for line in make_text(text_id, vocabularies[text_id % 3])
    ]
    lines += [
        *make_text(30, vocabularies[0] + vocabularies[1]),
        (31, ""),
        (32, "the and"),
    ]
    topics = learn_topics(
        make_df(spark, lines, "text_id long, line string"),
        n_topics=3,
        n_leading_words=8,
    )

    top_words = defaultdict(list)
    shares = defaultdict(dict)
    for topic, _, word, _ in rows(topics.leading_words):
        top_words[topic].append(word)
    true_topic_ids = {
        topic: vocabularies.index(sorted(words)) for topic, words in top_words.items()
    }
    for text_id, topic, share in rows(topics.mixtures):
        shares[text_id][true_topic_ids[topic]] = share
    assert all(shares[text_id][text_id % 3] > 0.95 for text_id in range(30))
    assert shares[30] == pytest.approx({0: 0.5, 1: 0.5, 2: 0}, abs=0.15)
    assert shares[31] == dict.fromkeys(range(3), 1 / 3) != shares[32]


def test_recovers_topics_from_short_texts_without_repeated_words(spark):
    rng = random.Random(3)
    vocabularies = [
        [f"{stem}{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
        for stem in ("sea", "farm", "town")
    ]
    lines = [
        (text_id, " ".join(rng.sample(vocabularies[text_id % 3], 8)))
        for text_id in range(300)
    ]
    mixtures = rows(
        learn_topics(
            make_df(spark, lines, "text_id long, line string"), n_topics=3
        ).mixtures
    )
    assignments = [
        (text_id % 3, topic) for text_id, topic, share in mixtures if share > 0.95
    ]
    assert (
        len(assignments) == 300
        and len(set(assignments)) == len({topic for _, topic in assignments}) == 3
    )


def test_topic_iteration_shuffles_words_once_per_block_group_and_never_shuffles_counts(
    spark, monkeypatch
):
    rng = random.Random(4)
    n_cores = spark.sparkContext.defaultParallelism
    vocabularies = [
        [f"{stem}{letter}" for letter in "abcdefghij"] for stem in ("sea", "farm")
    ]
    lines = [
        (text_id, " ".join(rng.sample(vocabularies[text_id % 2], 8)))
        for text_id in range(48 * n_cores)
    ]
    original_store_measured = IterationStore.store_measured
    word_row_counts = []
    shuffled_columns = set()

    def record_shuffled_columns(plan):
        if plan.nodeName() == "Exchange":
            shuffled_columns.update(plan.schema().fieldNames())
        for i in range(plan.children().size()):
            record_shuffled_columns(plan.children().apply(i))

    def spy_store_measured(iteration_store, df, **metrics):
        record_shuffled_columns(df._jdf.queryExecution().executedPlan().initialPlan())
        stored, totals = original_store_measured(iteration_store, df, **metrics)
        word_row_counts.append(stored.filter("word_id IS NOT NULL").count())
        return stored, totals

    monkeypatch.setattr("tallyline.text.topics.BLOCK_ENTRIES", 32)
    monkeypatch.setattr(IterationStore, "store_measured", spy_store_measured)
    mixtures = rows(
        learn_topics(
            make_df(spark, lines, "text_id long, line string"), n_topics=2
        ).mixtures
    )
    assignments = [
        (text_id % 2, topic) for text_id, topic, share in mixtures if share > 0.95
    ]
    assert (
        len(assignments) == len(lines)
        and len(set(assignments)) == len({topic for _, topic in assignments}) == 2
    )
    assert max(word_row_counts) <= 20 * n_cores
    assert "parts" in shuffled_columns and "weight" not in shuffled_columns


def test_every_text_has_all_topics_with_shares_summing_to_one(spark, awkward_tables):
    totals = (
        models.text_topics(spark, awkward_tables)
        .groupBy("text_id")
        .agg(F.count("*"), F.sum("topic_share"))
    )
    assert_rows(
        totals,
        rows(
            run_sql(
                awkward_tables, "SELECT DISTINCT text_id, 8, 1::DOUBLE FROM prose_lines"
            )
        ),
    )
