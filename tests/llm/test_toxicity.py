"""Tests for toxicity scoring. The insults and threats are synthetic and are not aimed at anyone."""

import random

import pytest
from pyspark.sql import functions as F

from tallyline.llm import queries
from tallyline.llm.abuse_grammar import AbuseGrammar
from tallyline.llm.corpus import read_corpus_table
from tallyline.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tallyline.llm.transducers import Transducer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def grammar():
    return AbuseGrammar(["blorg"])


def test_transducer_composition_matches_sequential_application():
    substitute = Transducer.from_rule(
        "ab",
        0,
        lambda state, tag: ("b" if state == 2 else tag, state + 1.0, (state + 1) % 3),
    )
    delay = Transducer.from_rule(
        "ab",
        "a",
        lambda prev_tag, tag: (prev_tag, 0.5 if prev_tag == tag else 2.0, tag),
    )
    tags = random.Random(0).choices("ab", k=200)
    first_arcs = list(substitute.run(tags))
    expected = [
        (second.output, first.weight * second.weight)
        for first, second in zip(
            first_arcs, delay.run(arc.output for arc in first_arcs)
        )
    ]
    assert [arc[:2] for arc in substitute.then(delay).run(tags)] == expected


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("take out the trash", [("abuse", 1)]),
        ("you are an idiot", [("abuse", 2.5)]),
        ("you utter blorgling", [("abuse", 3.125)]),
        ("you are not an idiot", [("abuse", 0.25)]),
        ("you aren’t stupid", [("abuse", 0.25)]),
        ("no, you idiot", [("abuse", 2.5)]),
        ("they said you are an idiot. you idiot!", [("abuse", 0.5), ("abuse", 2.5)]),
        ('the note read "go. you idiot" but you are a fool', [("abuse", 0.5 + 2.5)]),
        ("i'll kill you", [("threat", 4.5)]),
        ("ich werde dich töten", [("threat", 4.5)]),
        ("i will never hurt you", [("threat", 0.45)]),
        ("kill the process; you can restart it", []),
        ("thank you. scumbled paint", []),
    ],
)
def test_clause_weights_depend_on_target_negation_and_speaker(grammar, line, expected):
    assert [
        (kind, round(weight, 6)) for _, kind, weight in grammar.clauses(line)
    ] == expected


def test_edge_case_rows_are_scored_and_preserved(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Take out the trash.",
        "fine words " * 50_000 + "\nYOU stupid idiot, I will kill you",
    ]
    docs_df = make_documents(
        spark, texts * 2, [None, *range(1, len(texts))] * 2
    ).withColumn("score", F.lit("own"))
    scores = rows(score_toxicity(docs_df).select("doc_id", "score"))[::2]
    assert (
        len({score for _, score in scores[:-2]}) == 1
        and 0 < scores[0][1] < scores[-2][1] < 0.7 < scores[-1][1] < 1
    )
    assert (
        rows(without_clashing_columns(drop_toxic(with_clashing_columns(docs_df))))
        == rows(docs_df)[:-2]
    )


def test_fit_learns_insult_stems_and_ignores_cooccurring_words(spark):
    rng = random.Random(1)
    benign_words = ["".join(rng.choices("aeioumnpst", k=6)) for _ in range(60)]
    clean_texts = [" ".join(rng.choices(benign_words, k=30)) for _ in range(300)]
    toxic_texts = [
        f"{text} blorg{rng.choice(benign_words)} blorg{rng.choice(benign_words)}"
        for text in clean_texts[:30]
    ]
    known_insult_texts = [
        f"lighthouse moron idiot loser {text}" for text in clean_texts[30:60]
    ]
    labels_df = make_df(
        spark,
        [*enumerate([1] * 60 + [0] * 240), (None, 1), (0, None), (0, 1)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(
        with_clashing_columns(
            make_documents(spark, toxic_texts + known_insult_texts + clean_texts[60:])
        ),
        labels_df,
    )
    assert model.insult_stems == ("blorg",)
    assert rows(
        drop_toxic(make_documents(spark, ["blorgish blorgs", "a lighthouse"]), model)[
            ["doc_id"]
        ]
    ) == [(1,)]


@pytest.mark.parametrize("texts", [[], ["only one label"]])
def test_fit_returns_default_model_without_both_classes(spark, texts):
    docs_df = make_documents(spark, texts)
    assert (
        fit_toxicity(docs_df, make_df(spark, [(0, 0)], LABELS_SCHEMA))
        == ToxicityModel()
    )
    assert drop_toxic(docs_df).count() == len(texts)


def test_held_out_recall_and_precision_exceed_thresholds(spark, medium_tables):
    held_out_df = queries.document_toxicity(spark, medium_tables).filter("held_out")
    outcomes = rows(
        held_out_df.join(read_corpus_table(spark, medium_tables, "labels"), "doc_id")[
            "toxic", "predicted"
        ]
    )
    true_positives = outcomes.count((1, 1))
    false_negatives = outcomes.count((1, 0))
    false_positives = outcomes.count((0, 1))
    assert (
        true_positives / (true_positives + false_negatives) > 0.75
        and true_positives / (true_positives + false_positives) > 0.9
    )
