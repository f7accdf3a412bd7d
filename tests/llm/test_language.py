import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import queries
from tallyline.llm.language import ContextTree, fit_language_model, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.support import assert_rows, make_df, rows, run_sql

TRAINING = {
    "en": ["the cat sat on the mat", "the end", "the end"],
    "de": ["die Katze saß auf der Matte", ""],
}


def training_table(spark, texts_by_language):
    data = [(text, lang) for lang, texts in texts_by_language.items() for text in texts]
    return make_df(
        spark, [*data, (None, "fr"), ("unlabelled", None)], "text string, lang string"
    )


def byte_contexts(text, order):
    """Return each byte with its preceding contexts, longest first."""
    padded = b" " * order + text.encode()
    return [
        (padded[i], [padded[i - size : i] for size in range(order, -1, -1)])
        for i in range(order, len(padded))
    ]


def reference_code_length(training_texts, text, order):
    counts = defaultdict(Counter)
    for byte, contexts in (
        pair for sample in training_texts for pair in byte_contexts(sample, order)
    ):
        for context in contexts:
            counts[context][byte] += 1
    bits = 0.0
    for byte, contexts in byte_contexts(text, order):
        excluded = set()
        for symbol_counts in (
            counts[context] for context in contexts if context in counts
        ):
            total = sum(
                n for symbol, n in symbol_counts.items() if symbol not in excluded
            ) + len(symbol_counts)
            bits += math.log2(total / (symbol_counts[byte] or len(symbol_counts)))
            if byte in symbol_counts:
                break
            excluded |= set(symbol_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_coder(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        "123 !",
        "the mat",
        "the mat",
        "der Katze",
        "the cat " * 5000,
    ]
    model = fit_language_model(training_table(spark, TRAINING), order)
    result = without_clashing_columns(
        identify_languages(with_clashing_columns(make_documents(spark, texts)), model)
    )

    def expected(text):
        if not any(map(str.isalpha, text or "")):
            return "und", 0.0, None
        (best_bits, lang), (other_bits, _) = sorted(
            (reference_code_length(samples, text, order), lang)
            for lang, samples in TRAINING.items()
        )
        return lang, 1 / (1 + 2 ** (best_bits - other_bits)), best_bits

    assert_rows(
        result["doc_id", "lang_pred", "score", "code_bits"],
        [(n, *expected(t)) for n, t in enumerate(texts)],
    )


def test_pruned_tree_probabilities_sum_to_one(spark):
    model = fit_language_model(
        training_table(spark, {"xx": [random_text(0, 3000)]}), order=3, max_entries=600
    )
    ngrams, counts = model.counts["xx"]
    assert 150 < len(ngrams) <= 600
    for context in (b" w1", b"123", b"???"):
        windows = int.from_bytes(context) * 256 + np.arange(256)
        assert np.exp2(
            -ContextTree(ngrams, counts, 3).bits(windows)
        ).sum() == pytest.approx(1)


def tree_sizes(model):
    return {lang: len(ngrams) for lang, (ngrams, _) in model.counts.items()}


def test_counts_are_not_pruned_without_max_entries(spark):
    # Use synthetic random characters so that nearly every long context is unique.
    text = np.random.default_rng(0).integers(33, 127, 500_000, np.uint8).tobytes()
    padded = b" " * 6 + text
    n_entries = sum(
        len({padded[i - size : i + 1] for i in range(6, len(padded))})
        for size in range(7)
    )
    assert n_entries > 2**21
    assert tree_sizes(
        fit_language_model(training_table(spark, {"xx": [text.decode()]}), order=6)
    ) == {"xx": n_entries}


def test_large_language_is_pruned_to_remaining_budget_with_warning(spark, recwarn):
    table = training_table(spark, {"large": [random_text(0, 3000)], "small": ["ab"]})
    full_sizes = tree_sizes(fit_language_model(table))
    n_entries = sum(full_sizes.values())
    assert tree_sizes(fit_language_model(table, max_entries=n_entries)) == full_sizes
    pruned_sizes = tree_sizes(fit_language_model(table, max_entries=n_entries - 1))
    (message,) = (
        str(warning.message) for warning in recwarn if "pruned" in str(warning.message)
    )
    assert (
        f"pruned {full_sizes['large'] - pruned_sizes['large']} of {n_entries} counts"
        in message
    )
    assert pruned_sizes["small"] == full_sizes["small"]


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    def predict(texts_by_language, texts):
        model = fit_language_model(training_table(spark, texts_by_language))
        docs = make_documents(spark, texts).withColumn("score", F.lit("old"))
        return rows(identify_languages(docs, model)["lang_pred", "score"])

    assert predict({"b": ["same"], "a": ["same"]}, ["text"]) == [("a", 0.5)]
    assert predict({}, ["text"]) == [("und", 0.0)]
    assert predict({}, []) == []


def test_identifies_language_of_held_out_documents(spark, medium_tables):
    labels = dict(rows(run_sql(medium_tables, "SELECT doc_id, lang FROM documents")))
    result = rows(queries.document_languages(spark, medium_tables))
    is_correct = [
        labels[doc_id] == lang for doc_id, held_out, lang, *_ in result if held_out
    ]
    assert (
        len(result) == len(labels)
        and len(is_correct) > len(labels) / 4
        and np.mean(is_correct) > 0.95
    )
