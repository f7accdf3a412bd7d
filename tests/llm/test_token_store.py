import zlib
from contextlib import contextmanager
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from tallyline.llm import perfect_hash, queries, token_store
from tallyline.llm.packing import PackingConfig, _WordEncoder
from tallyline.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, rows, run_sql

WORD_BPE = PackingConfig(
    queries.resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
)
BYTE_BPE = PackingConfig(
    queries.resolve_tokenizer_path("byte_bpe_50k.json"), end_id=70_000
)


def reference_token_ids(packing, texts):
    encodings = Tokenizer.from_file(packing.tokenizer_path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [np.array([*encoding.ids, packing.end_id], "<u4") for encoding in encodings]


def start_offsets(token_arrays):
    return accumulate(map(len, token_arrays), initial=0)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 7, 50_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    keys = np.arange(n_keys) * 2**40 - 5
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.compute_buckets(keys, n_keys)]
    assert sorted(perfect_hash.compute_slots(keys, pilots, n_keys)) == list(
        range(n_keys)
    )


@pytest.mark.parametrize(("packing", "id_type"), [(WORD_BPE, "<u2"), (BYTE_BPE, "<u4")])
@pytest.mark.usefixtures("tiny_blocks")
def test_store_writes_reference_token_ids_in_order_and_supports_lookup(
    spark, tmp_path, packing, id_type
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 30_000),
        *(random_text(seed, 5) for seed in range(30)),
    ]
    doc_ids = [-(2**63), *range(0, 7 * (len(texts) - 2), 7), 2**63 - 1]
    docs_df = make_documents(
        spark,
        [*texts[::-1], texts[5], "x", "no id"],
        [*doc_ids[::-1], doc_ids[5], doc_ids[6], None],
    )
    store_dir = tmp_path / "a store"
    write_token_store(
        with_clashing_columns(docs_df), str(store_dir), packing, n_shards=3
    )

    store = TokenStore.open(str(store_dir))
    expected = reference_token_ids(packing, texts)
    shards = sorted(store_dir.glob("*.ids"))
    assert len(shards) == 3
    assert np.array_equal(
        np.concatenate([np.fromfile(shard, id_type) for shard in shards]),
        np.concatenate(expected),
    )
    assert all(
        np.array_equal(store.get(doc_id), token_ids)
        for doc_id, token_ids in zip(doc_ids, expected, strict=True)
    )
    assert all(store.get(doc_id) is None for doc_id in range(1, 700, 7))
    requested_df = make_df(
        spark, zip([*doc_ids[::2], doc_ids[0], None, 1]), "doc_id long"
    )
    all_rows = [
        (doc_id, start, len(token_ids), token_ids.tobytes())
        for doc_id, start, token_ids in zip(doc_ids, start_offsets(expected), expected)
    ]
    assert rows(store.read(requested_df)) == all_rows[::2]


@pytest.mark.parametrize("memory_bytes", [0, 600, 2**20])
def test_word_cache_preserves_token_ids_and_respects_memory_limit(
    monkeypatch, memory_bytes
):
    monkeypatch.setattr("tallyline.llm.packing.MEMORY_BYTES", memory_bytes)
    encoder = _WordEncoder(
        Path(WORD_BPE.tokenizer_path).read_text(encoding="utf-8"), np.dtype("<u4")
    )
    encoded_words = []
    original_encode = encoder._encode
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda words: encoded_words.extend(words.to_pylist()) or original_encode(words),
    )
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(random_text(seed, 12, vocabulary=60) for seed in range(40)),
        *EDGE_CASE_TEXTS[1:],
    ]
    for text, expected in zip(texts, reference_token_ids(WORD_BPE, texts), strict=True):
        assert encoder.pack(pa.array([text])).to_pylist() == [expected[:-1].tobytes()]
        assert (
            sum(
                len(row["word"].encode()) + len(row["ids"])
                for row in encoder._known.to_pylist()
            )
            <= memory_bytes
        )
    assert (len(encoded_words) == len(set(encoded_words))) == (memory_bytes == 2**20)


def test_writes_are_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    original_new_file = token_store._new_file

    @contextmanager
    def fail_on_first_attempt(directory, name):
        with original_new_file(directory, name) as file:
            yield file
        if TaskContext.get() and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("this executor is made to fail")

    docs_df = make_documents(spark, [random_text(seed, 9) for seed in range(20)])
    write_token_store(docs_df, str(tmp_path / "calm"), WORD_BPE, n_shards=2)
    monkeypatch.setattr(token_store, "_new_file", fail_on_first_attempt)
    write_token_store(docs_df, str(tmp_path / "rough"), WORD_BPE, n_shards=2)
    baseline_files, retried_files = (
        {file.name: file.read_bytes() for file in store_dir.iterdir()}
        for store_dir in tmp_path.iterdir()
    )
    assert baseline_files == retried_files


def test_empty_input_creates_empty_store_and_overwrite_raises(spark, tmp_path):
    store = write_token_store(make_documents(spark, []), str(tmp_path), WORD_BPE)
    assert store.get(0) is None and rows(store.read(make_documents(spark, ["x"]))) == []
    with pytest.raises(FileExistsError):
        write_token_store(make_documents(spark, ["x"]), str(tmp_path), WORD_BPE)


def test_query_matches_reference_tokenizer(spark, small_tables):
    doc_ids, texts = zip(
        *rows(run_sql(small_tables, "SELECT doc_id, text FROM documents")), strict=True
    )
    token_arrays = reference_token_ids(WORD_BPE, texts)
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for doc_id, start, token_ids in zip(
            doc_ids, start_offsets(token_arrays), token_arrays
        )
    ]
    assert rows(queries.token_store_round_trip(spark, small_tables)) == expected
