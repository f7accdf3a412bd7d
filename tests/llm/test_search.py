import math
import random

import numpy as np
import pytest

from tallyline.llm import ball_tree, queries, search
from tallyline.llm.ball_tree import NO_SCORE, BallTree, BestMatches
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_matches_sql, make_df, rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors, corpus_vectors, k, skip_own_id):
    def rank_matches(query_id, query):
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus_vectors
            if not (skip_own_id and vec_id == query_id)
        ]
        scores = [
            (
                max(min(sum(map(int.__mul__, query, vector)), 2**63 - 1), 1 - 2**63),
                vec_id,
            )
            for vec_id, vector in candidates
        ]
        return enumerate(
            sorted(scores, key=lambda match: (-match[0], match[1]))[:k], start=1
        )

    return sorted(
        (query_id, rank, vec_id, score)
        for query_id, query in query_vectors
        for rank, (score, vec_id) in rank_matches(query_id, query)
    )


def test_ball_tree_pruning_improves_with_initial_score_bounds(monkeypatch):
    monkeypatch.setattr(ball_tree, "LEAF_ROWS", 16)
    vectors = np.random.default_rng(0).integers(-1000, 1000, (4000, 3))
    tree = BallTree(np.arange(4000), vectors)
    query_vectors = vectors[:20]
    baseline = BestMatches(np.full(20, NO_SCORE), 5)
    tree.search(query_vectors, None, baseline)
    bounded = BestMatches(baseline.floors, 5)
    tree.search(query_vectors, None, bounded)
    assert np.array_equal(
        baseline.ids, (-query_vectors @ vectors.T).argsort(kind="stable")[:, :5]
    )
    assert np.array_equal(baseline.ids, bounded.ids)
    assert bounded.n_scored < baseline.n_scored < 0.25 * 20 * 4000


@pytest.mark.parametrize(("k", "skip_own_id"), [(7, True), (1000, False)])
def test_sharded_search_with_ties_matches_brute_force(
    spark, monkeypatch, k, skip_own_id
):
    monkeypatch.setattr(search, "SHARD_COMPONENTS", 45)
    rng = random.Random(0)
    corpus_vectors = list(
        enumerate(
            [
                [1, 1, 1] if i % 3 == 0 else rng.choices(range(-3, 4), k=3)
                for i in range(300)
            ]
        )
    )
    corpus_vectors += [
        (300, []),
        (301, [2]),
        (302, [0, 0, 0]),
        (303, [2**31 + 1, 1, 0]),
        (2**63 - 1, [2**62, -(2**62), 5]),
    ]
    query_vectors = corpus_vectors[::10] + corpus_vectors[-4:]
    ignored_rows = [
        (None, [9, 9, 9]),
        (400, None),
        (401, [9, None, 9]),
        corpus_vectors[0],
        (301, [1]),
    ]
    input_dfs = (
        with_clashing_columns(make_df(spark, vectors + ignored_rows, SCHEMA))
        for vectors in (query_vectors, corpus_vectors)
    )
    result_df = search.top_inner_products(*input_dfs, k, skip_own_id=skip_own_id)
    assert rows(result_df) == brute_force_top_k(
        query_vectors, corpus_vectors, k, skip_own_id
    )


def test_empty_queries_or_corpus_return_no_matches(spark):
    single_row_df = make_df(spark, [(0, [1])], SCHEMA)
    empty_df = make_df(spark, [], SCHEMA)
    assert (
        rows(search.top_inner_products(single_row_df, empty_df))
        == rows(search.top_inner_products(empty_df, single_row_df))
        == []
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized_df = make_df(spark, enumerate(vectors), "n int, v array<float>").select(
        "n", search.quantize("v")
    )
    assert [vector for _, vector in rows(quantized_df)] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        queries.nearest_embeddings(spark, small_tables),
        small_tables,
        queries.NEAREST_EMBEDDINGS_SQL,
    )
