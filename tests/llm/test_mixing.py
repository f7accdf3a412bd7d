import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyline.llm.mixing import MixTarget, mix_sources, compute_source_weights
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.support import make_df, physical_plan, rows

TOKENS = {"web": 90_000, "books": 9_000, None: 1_000}


def compute_mixing_plan(spark, target, token_counts=TOKENS):
    weights = compute_source_weights(
        make_df(spark, token_counts.items(), "source string, n_tokens long"), target
    )
    return {row["source"]: row for row in weights.collect()}


def test_exponent_meets_target_entropy(spark):
    sources = compute_mixing_plan(
        spark, MixTarget(entropy=0.8, max_epochs=100)
    ).values()
    assert -sum(
        row["weight"] * math.log(row["weight"], 3) for row in sources
    ) == pytest.approx(0.8, abs=1e-5)
    powers = [row["n_tokens"] ** row["exponent"] for row in sources]
    assert [row["weight"] for row in sources] == pytest.approx(
        [power / sum(powers) for power in powers]
    )


def test_max_epochs_takes_precedence_over_entropy(spark):
    assert (
        compute_mixing_plan(spark, MixTarget(entropy=0.8, max_epochs=3))[None]["budget"]
        == 3000
    )


def test_exponent_is_bounded_by_uniform_and_proportional_weights(spark):
    assert {
        row["budget"]
        for row in compute_mixing_plan(spark, MixTarget(budget=3000)).values()
    } == {1000}
    assert {
        source: row["budget"]
        for source, row in compute_mixing_plan(spark, MixTarget(entropy=0.1)).items()
    } == TOKENS
    with pytest.raises(ValueError, match="cannot fill"):
        compute_mixing_plan(spark, MixTarget(max_epochs=2, budget=200_001))


def test_each_source_fills_its_budget_with_full_epochs_first(spark, request):
    sources = ["web"] * 900 + ["books"] * 90 + [None] * 10
    data = [(n, "word " * (n % 9), source) for n, source in enumerate(sources)]
    docs = make_df(spark, data, "doc_id long, text string, source string")
    target = MixTarget(max_epochs=2.5)
    mixed = mix_sources(with_clashing_columns(docs), target)
    assert not re.search("Python|Arrow", physical_plan(mixed))
    sampled_rows = rows(without_clashing_columns(mixed))

    available = Counter()
    used = Counter()
    epochs = defaultdict(list)
    for doc_id, source in enumerate(sources):
        available[source] += doc_id % 9 + 1
    for doc_id, _, source, epoch, _ in sampled_rows:
        used[source] += doc_id % 9 + 1
        epochs[doc_id].append(epoch)
    budgets = {
        source: row["budget"]
        for source, row in compute_mixing_plan(spark, target, available).items()
    }
    assert budgets["web"] < available["web"] and all(
        0 <= budgets[source] - used[source] < 9 for source in available
    )
    for doc_id, source in enumerate(sources):
        full_epochs = budgets[source] // available[source]
        assert epochs[doc_id] in (
            list(range(full_epochs)),
            list(range(full_epochs + 1)),
        )

    assert rows(mix_sources(docs, target, seed=1)) != sampled_rows
    request.getfixturevalue("no_broadcasts")
    assert rows(mix_sources(docs.repartition(5), target)) == sampled_rows


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_documents(
        spark, EDGE_CASE_TEXTS * 2, [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    two_epoch_target = MixTarget(budget=2 * docs.count())
    mixed = mix_sources(
        docs.withColumn("epoch", F.lit("old")), two_epoch_target, n_tokens=F.lit(None)
    )
    assert rows(mixed.drop("position")) == rows(
        docs.withColumn("epoch", F.explode(F.lit([0, 1])))
    )
    assert rows(mix_sources(make_documents(spark, []))) == []
