import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm import passage_dedup, queries
from tallyline.llm.compact_windows import (
    build_compact_windows,
    flag_valid_window_starts,
    hash_shingle_sequences,
    find_true_runs,
    count_window_overlaps,
)
from tallyline.llm.passage_dedup import (
    PassageDedupConfig,
    drop_repeated_passages,
    find_duplicate_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
    replace_word,
    without_clashing_columns,
)
from tests.support import make_df, rows, run_sql


def reference_cartesian_nodes(hashes, left, right, width):
    """Recursively list the Cartesian tree nodes whose subtrees span at least ``width`` hashes."""
    if right - left < width:
        return []
    root = min(range(left, right), key=hashes.__getitem__)
    node = (root, max(left, root - width + 1), min(root, right - width))
    return [
        *reference_cartesian_nodes(hashes, left, root, width),
        node,
        *reference_cartesian_nodes(hashes, root + 1, right, width),
    ]


def exact_duplicate_words(texts_by_id, n_words):
    seen, duplicates = set(), set()
    for doc_id, text in texts_by_id:
        words = (text or "").encode().lower().split()
        for start in range(len(words) - n_words + 1):
            passage = tuple(words[start : start + n_words])
            if passage in seen:
                duplicates.update(
                    (doc_id, pos) for pos in range(start, start + n_words)
                )
            seen.add(passage)
    return duplicates


def near_duplicate_words(texts, config=PassageDedupConfig()):
    """Return the (doc_id, word position) pairs of near-duplicate passages using exact Jaccard similarity.

    Each passage is compared with every earlier, non-overlapping passage that shares a shingle with it.
    """
    inverted_index = defaultdict(list)
    shingle_sets = {}
    duplicates = set()
    for doc_id, text in enumerate(texts):
        words = text.split()
        shingles = list(
            zip(*(words[offset:] for offset in range(config.shingle_words)))
        )
        is_marked = np.zeros(len(words), bool)
        for start in range(len(words) - config.min_words + 1):
            passage = shingle_sets[doc_id, start] = set(
                shingles[start : start + config.width]
            )
            for candidate, n_shared in Counter(
                key for shingle in passage for key in inverted_index[shingle]
            ).items():
                is_similar = (
                    n_shared / (len(passage) + len(shingle_sets[candidate]) - n_shared)
                    >= config.threshold
                )
                if is_similar and candidate <= (doc_id, start - config.width):
                    shared_positions = [
                        pos
                        for pos in range(start, start + config.width)
                        if shingles[pos] in shingle_sets[candidate]
                    ]
                    is_marked[
                        shared_positions[0] : shared_positions[-1]
                        + config.shingle_words
                    ] = True
            for shingle in passage:
                inverted_index[shingle].append((doc_id, start))
        for first, last in zip(*find_true_runs(is_marked)):
            if last - first + 1 >= config.min_words:
                duplicates.update((doc_id, pos) for pos in range(first, last + 1))
    return duplicates


def make_quote_families(n_families):
    """Generate four texts per family: two partial quotes of a passage, the passage, and a near duplicate."""
    texts = []
    for seed in range(n_families):
        rng = random.Random(seed)
        words = random_text(seed, rng.randrange(52, 70)).split()
        n_quoted = rng.choice([40, 44, 47])
        edit_pos = rng.randrange(10, len(words) - 10)
        edit = rng.choice([["changed"], [], [words[edit_pos], "added"]])
        family = (
            words[:n_quoted],
            words[-n_quoted:],
            words,
            [*words[:edit_pos], *edit, *words[edit_pos + 1 :]],
        )
        for variant in family:
            padding = random_text(10**6 + len(texts), 24).split()
            texts.append(" ".join([*padding[:12], *variant, *padding[12:]]))
    return texts


def removed_word_positions(spark, texts):
    spans = rows(find_duplicate_spans(make_documents(spark, texts)))
    return {
        (doc_id, pos)
        for doc_id, first, n_words, _ in spans
        for pos in range(first, first + n_words)
    }


def make_same_signature_windows(spark, excerpts, marks, config):
    """Build a source window per document and a query window per entry in ``marks``, all with one signature."""
    sources = [
        (
            1,
            doc_id,
            0,
            len(shingles) - config.width,
            np.array(shingles, np.uint32).tobytes(),
        )
        for doc_id, shingles in enumerate(excerpts)
    ]
    windows = [(*source, None) for source in sources] + [
        (*sources[doc_id], bytes(mask)) for doc_id, mask in marks.items()
    ]
    schema = "signature long, doc_id long, first int, last int, shingles binary, marks binary"
    return make_df(spark, windows, schema)


def collect_matched_runs(cells_df, config):
    return rows(
        cells_df.mapInArrow(
            partial(passage_dedup._match_cells, config), passage_dedup._RUNS
        )
    )


@pytest.mark.parametrize(
    ("width", "n_values"), [(2, 1000), (7, 1000), (16, 3), (500, 9)]
)
def test_compact_windows_match_reference_cartesian_nodes(width, n_values):
    hashes = np.random.default_rng(0).integers(n_values, size=400)
    offsets = [0, 0, 5, 150, 150, 400]
    expected = [
        (text_index, *node)
        for text_index, (start, end) in enumerate(zip(offsets, offsets[1:]))
        for node in reference_cartesian_nodes(hashes[start:end], 0, end - start, width)
    ]
    starts = np.flatnonzero(flag_valid_window_starts(np.array(offsets), width))
    assert (
        list(
            zip(
                *build_compact_windows(
                    hashes.astype(np.uint64) << 32, np.array(offsets), width, starts
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("n_words", [1, 3, 5])
def test_shingle_hashes_are_equal_iff_normalized_words_are_equal(n_words):
    rng = random.Random(0)
    words = [
        b"a",
        b"A",
        b"a\0",
        b"\xff",
        b"x" * 8,
        b"x" * 9,
        b"x" * 8 + b"y" * 8,
        b"y" * 8 + b"x" * 8,
        b"\t\x0b",
    ]
    texts = [b" ".join(rng.choices(words, k=size)) for size in (0, 1, 2, 5, 9000, 0)]
    tokenized = [text.lower().split() for text in texts]
    expected = [
        [
            tuple(tokens[start : start + n_words])
            for start in range(len(tokens) - n_words + 1)
        ]
        for tokens in tokenized
    ]
    hashes, offsets = hash_shingle_sequences(pa.array(texts), n_words)
    pairs = set(zip(hashes, sum(expected, []), strict=True))
    assert len(pairs) == len(set(hashes)) == len({shingle for _, shingle in pairs})
    assert np.diff(offsets).tolist() == list(map(len, expected))


def test_window_overlaps_match_set_intersection_and_union_sizes():
    left, right = np.random.default_rng(0).integers(12, size=(2, 200))
    set_pairs = [
        (set(left[start : start + 9]), set(right[start : start + 9]))
        for start in range(192)
    ]
    assert list(zip(*count_window_overlaps(left, right, 9)))[:192] == [
        (len(a & b), len(a | b)) for a, b in set_pairs
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_finds_exact_duplicates_despite_minhash_collisions(spark):
    rng = random.Random(0)
    texts = [
        random_text(seed, rng.randrange(80), vocabulary=3) for seed in range(60)
    ] + ["a b " * 30]
    spans = rows(
        find_duplicate_spans(
            make_documents(spark, texts),
            PassageDedupConfig(min_words=9, shingle_words=2, threshold=1),
        )
    )
    actual = {
        (doc_id, pos)
        for doc_id, first, n_words, _ in spans
        for pos in range(first, first + n_words)
    }
    assert set() < exact_duplicate_words(enumerate(texts), 9) <= actual


def test_finds_near_duplicates_despite_earlier_partial_quotes(spark):
    texts = make_quote_families(30)
    expected = near_duplicate_words(texts)
    assert {doc_id for doc_id, _ in expected} >= set(range(3, len(texts), 4))
    assert removed_word_positions(spark, texts) == expected


@pytest.mark.usefixtures("no_broadcasts")
def test_finds_near_duplicates_among_documents_sharing_a_template(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "_CELL_WINDOWS", 4)
    templated_texts = [
        f"{random_text(seed, 6)} {random_text(0, 40)} {random_text(100 + seed, 6)}"
        for seed in range(1, 41)
    ]
    texts = templated_texts + [
        replace_word(templated_texts[i], i, "changed") for i in range(15, 35)
    ]
    expected = near_duplicate_words(texts)
    assert {doc_id for doc_id, _ in expected} == set(range(40, 60))
    assert removed_word_positions(spark, texts) == expected


def test_common_shingle_does_not_cause_excessive_window_replication(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "_CELL_WINDOWS", 4)
    config, n_pairs = PassageDedupConfig(), 100
    excerpts = [
        [0] * 41 + [1 + 5 * (doc_id % n_pairs) + offset for offset in range(5)]
        for doc_id in range(2 * n_pairs)
    ]
    windows_df = make_same_signature_windows(
        spark, excerpts, dict.fromkeys(range(2 * n_pairs), [0] * 46), config
    )
    cells_df = passage_dedup._assign_grid_cells(windows_df, config)
    assert cells_df.count() <= 2 * windows_df.count()
    assert set(collect_matched_runs(cells_df, config)) == {
        (source_id + n_pairs, source_id, 0, 45) for source_id in range(n_pairs)
    }


@pytest.mark.parametrize("cell_windows", [16, 4096])
def test_grid_cell_marks_and_sources_match_brute_force(
    spark, monkeypatch, cell_windows
):
    monkeypatch.setattr(passage_dedup, "_CELL_WINDOWS", cell_windows)
    rng = random.Random(0)
    config = PassageDedupConfig(min_words=8, shingle_words=1, threshold=0.7)
    excerpts = []
    marks = {}
    earlier_passages = []
    expected = []
    for doc_id in range(400):
        size, vocabulary = rng.randrange(8, 13), range(
            doc_id % 5 * 8, doc_id % 5 * 8 + rng.choice([3, 12])
        )
        shingles = [0 if pos == 7 else rng.choice(vocabulary) for pos in range(size)]
        unmarked_range = range(*sorted(rng.sample(range(size + 1), 2)))
        excerpts.append(shingles)
        marks[doc_id] = [pos not in unmarked_range for pos in range(size)]
        passages = [set(shingles[start : start + 8]) for start in range(size - 7)]
        for start, passage in enumerate(passages):
            for source_id, candidate in earlier_passages:
                if (
                    len(passage & candidate) / len(passage | candidate)
                    >= config.threshold
                ):
                    shared_positions = [
                        pos
                        for pos in range(start, start + 8)
                        if shingles[pos] in candidate
                    ]
                    expected.append(
                        (doc_id, source_id, shared_positions[0], shared_positions[-1])
                    )
        earlier_passages += [(doc_id, passage) for passage in passages]

    def get_new_marks_and_sources(runs):
        new_marks, sources = set(), {}
        for doc_id, source_id, first, last in sorted(runs):
            if positions := {
                (doc_id, pos)
                for pos in range(first, last + 1)
                if not marks[doc_id][pos]
            }:
                new_marks |= positions
                sources.setdefault(doc_id, source_id)
        return new_marks, sources

    cells_df = passage_dedup._assign_grid_cells(
        make_same_signature_windows(spark, excerpts, marks, config), config
    )
    assert expected and get_new_marks_and_sources(
        collect_matched_runs(cells_df, config)
    ) == get_new_marks_and_sources(expected)


def test_removes_only_exact_and_near_duplicate_passages(spark):
    passage = random_text(0, 200)
    long_text = random_text(1, 60_000)
    words = passage.split()
    unchanged_texts = {
        None: passage,
        1: f"first {passage} last",
        2: f"only {' '.join(words[:49])} shared",
        3: " ".join(word if pos % 12 else "other" for pos, word in enumerate(words)),
        4: long_text,
    } | dict(enumerate(EDGE_CASE_TEXTS, start=20))
    duplicate_cases = {
        5: (
            f"é before\n{' '.join(words[10:60]).upper()}\n after ",
            "é before\nafter ",
            (2, 50, 1),
        ),
        6: (
            f"near {replace_word(replace_word(passage, 60, 'changed'), 130, words[130] + ' new')}",
            "near ",
            (1, 201, 1),
        ),
        7: (long_text, "", (0, 60_000, 4)),
        8: (
            f"{random_text(2, 70)} again {random_text(2, 70)}",
            f"{random_text(2, 70)} again ",
            (71, 70, 8),
        ),
    }
    docs_df = make_documents(
        spark,
        [
            *unchanged_texts.values(),
            *(case[0] for case in duplicate_cases.values()),
            long_text,
        ],
        [*unchanged_texts, *duplicate_cases, 4],
    )
    result_df = without_clashing_columns(
        drop_repeated_passages(with_clashing_columns(docs_df))
    )
    actual = {
        doc_id: (text, [tuple(span.values()) for span in spans])
        for doc_id, text, *_, spans in rows(result_df)
    }
    assert {doc_id: actual[doc_id][1] for doc_id in duplicate_cases} == {
        doc_id: [case[2]] for doc_id, case in duplicate_cases.items()
    }
    assert actual == {
        doc_id: (text, []) for doc_id, text in unchanged_texts.items()
    } | {doc_id: (case[1], [case[2]]) for doc_id, case in duplicate_cases.items()}


def test_single_repeated_word_produces_few_windows():
    docs = pa.record_batch({"doc_id": [0], "text": [b"spam " * 100_000]})
    assert (
        sum(
            batch.num_rows
            for batch in passage_dedup._build_window_batches(docs, PassageDedupConfig())
        )
        == PassageDedupConfig.n_hashes + 1
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_repeated_passages(make_documents(spark, []))) == []


def test_query_removes_all_exact_duplicates_with_few_false_positives(
    spark, medium_tables
):
    texts = rows(run_sql(medium_tables, "SELECT doc_id, text FROM documents"))
    result = rows(queries.deduplicated_passages(spark, medium_tables))
    spans = [
        (doc_id, span["first_word"], span["n_words"])
        for doc_id, *_, doc_spans in result
        for span in doc_spans
    ]
    removed = {
        (doc_id, pos)
        for doc_id, first, n_words in spans
        for pos in range(first, first + n_words)
    }
    assert exact_duplicate_words(texts, 50) <= removed
    assert len(removed - exact_duplicate_words(texts, 5)) < 0.01 * len(removed)
