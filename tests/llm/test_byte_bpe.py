import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from tallyline.llm import queries
from tallyline.llm.byte_bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode_documents,
    encode_documents,
)
from tallyline.llm.rank_queue import RankQueue
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.support import make_df, physical_plan, rows, run_sql

RANKS = queries.load_multilingual_ranks()
REFERENCE_ENCODER = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
ENCODER = Encoder(RANKS)


def reference_bpe_encode(text, ranks):
    parts = [bytes([byte]) for byte in text.encode()]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        pos = min(pairs)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("n_ranks", [1, 64, 65, 300_000])
def test_queue_pops_buckets_in_rank_order(n_ranks):
    ranks = np.random.default_rng(0).integers(n_ranks, size=500)
    queue = RankQueue(n_ranks)
    popped = []
    for batch in np.split(np.arange(500), 2):
        queue.push(ranks[batch], batch)
    while queue:
        rank, positions = queue.pop()
        popped += [(rank, position) for position in sorted(positions)]
    assert popped == sorted(zip(ranks, range(500), strict=True))


@settings(deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.text(strategies.characters(exclude_categories=["Cs", "Cn"])),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken(texts):
    assert ENCODER.encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_ENCODER.encode_ordinary_batch(texts)


@pytest.mark.parametrize("seed", range(30))
def test_encoding_matches_sequential_merges_for_random_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(token) for size in (2, 3, 4, 5) for token in product(b"ab", repeat=size)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([n]) for n in range(256)] + rng.sample(tokens, 45)
        )
    }
    texts = [
        "".join(rng.choices("ab", [1, 1 + seed % 4], k=size)) for size in range(60)
    ]
    assert Encoder(ranks).encode(pa.array(texts)).to_pylist() == [
        reference_bpe_encode(text, ranks) for text in texts
    ]


def test_edge_case_and_very_long_pre_tokens_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "a" * 50_001,
        " " * 9_999,
        "".join(random.Random(0).choices("etaoinshré", k=50_000)),
    ]
    encoded = encode_documents(
        with_clashing_columns(make_documents(spark, texts)), RANKS
    )
    result = without_clashing_columns(decode_documents(encoded, RANKS))
    expected = [
        (n, REFERENCE_ENCODER.encode_ordinary(text or ""), (text or "").encode())
        for n, text in enumerate(texts)
    ]
    assert rows(result["doc_id", "ids", "decoded"]) == expected
    assert (
        rows(
            decode_documents(encode_documents(make_documents(spark, []), RANKS), RANKS)
        )
        == []
    )


def test_unknown_ids_decode_to_null(spark):
    ids = [
        [RANKS[b"a"]],
        None,
        [],
        [RANKS[b"a"], None],
        [-1],
        [len(RANKS)],
        [RANKS[b"\xff"]],
    ]
    decoded = decode_documents(
        make_df(spark, enumerate(ids), "n int, ids array<int>"), RANKS
    )
    assert [row[-1] for row in rows(decoded)] == [
        b"a",
        None,
        b"",
        None,
        None,
        None,
        b"\xff",
    ]


def test_query_digests_match_tiktoken_ids_and_source_texts(spark, small_tables):
    def compute_digests(text):
        ids = REFERENCE_ENCODER.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    texts = rows(
        run_sql(small_tables, "SELECT doc_id, coalesce(text, '') FROM documents")
    )
    assert rows(queries.byte_bpe_round_trip(spark, small_tables)) == [
        (n, *compute_digests(text)) for n, text in texts
    ]


def test_texts_are_encoded_once_when_ids_are_reused(spark, small_tables):
    assert (
        physical_plan(queries.byte_bpe_round_trip(spark, small_tables)).count(
            "apply_to_batch("
        )
        == 1
    )
