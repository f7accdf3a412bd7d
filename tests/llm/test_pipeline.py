"""End-to-end tests of the corpus pipeline, using synthetic documents that exercise each stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.llm import queries
from tallyline.llm.byte_bpe import decode_documents
from tallyline.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    random_text,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.support import make_arrow_table, make_df, rows


@pytest.fixture
def empty_corpus(spark, tmp_path):
    for name, schema in {
        "documents": SCHEMA,
        "labels": "doc_id long, toxic int",
    }.items():
        pq.write_table(make_arrow_table([], schema), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, empty_corpus):
    long_text = random_text(0, 20_000)
    stage_cases = {
        20: "You stupid idiot, I will kill you.",
        21: f"{random_text(1, 30)}\nall rights reserved",
        22: f"{random_text(2, 30)}\nAll rights reserved",
        23: "all rights reserved",
        24: long_text,
        25: long_text.replace(" w1", "\nw1"),
        None: "no id",
    }
    data = [
        (doc_id, text, None, "web", None)
        for doc_id, text in [
            *enumerate(EDGE_CASE_TEXTS),
            *stage_cases.items(),
            (24, long_text),
        ]
    ]
    data += [
        (doc_id, random_text(doc_id, 20), "en", None, 0) for doc_id in range(100, 140)
    ]
    docs_df = with_clashing_columns(make_df(spark, data, SCHEMA))
    docs_df = docs_df.withColumns({"epoch": F.lit("own"), "removed_lines": F.lit(1)})

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, empty_corpus))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(rows(without_clashing_columns(docs_df)["doc_id", "text"]))
    ids_by_stage = [
        {row[0] for row in stage_rows} for stage_rows in [data, *stage_outputs]
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ] == [{20}, {23}, {1, 2, 3, 25}]
    assert dict(stage_outputs[2])[22] == random_text(2, 30)
    doc_counts = Counter(doc_id for doc_id, _ in stage_outputs[3])
    assert (
        set(stage_outputs[3]) <= set(stage_outputs[2])
        and sorted(doc_counts[doc_id] for doc_id in range(100, 140))
        == [1] * 30 + [2] * 10
    )

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, empty_corpus)
    decoded = rows(
        decode_documents(encoded_df, queries.load_multilingual_ranks())[
            "doc_id", "decoded"
        ]
    )
    assert decoded == [
        (doc_id, (text or "").encode()) for doc_id, text in stage_outputs[3]
    ]


def test_empty_corpus_returns_no_rows_with_expected_columns(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result_df.columns == ["doc_id", "lang", "source", "n_chars", "ids", "n_tokens"]
        and result_df.count() == 0
    )
