import random
import re
from fractions import Fraction

import pytest

from tallyline.llm import line_dedup, queries
from tallyline.llm.line_dedup import drop_repeated_lines, find_duplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
    replace_word,
    without_clashing_columns,
)
from tests.support import physical_plan, rows, run_sql


def brute_force_duplicates(texts_by_id, threshold):
    def is_similar(left, right):
        overlap = len(left & right)
        return (
            overlap * threshold.denominator
            >= (len(left) + len(right) - overlap) * threshold.numerator
        )

    seen, duplicates = [], []
    for doc_id, text in texts_by_id:
        for line_no, line in enumerate((text or "").split("\n")):
            if words := set(re.findall(r"[^ \t\r]+", line.lower())):
                if any(is_similar(words, other) for other in seen):
                    duplicates.append((doc_id, line_no))
                seen.append(words)
    return duplicates


@pytest.mark.parametrize(
    ("threshold", "common_count"), [("0.8", 256), ("0.5", 16), ("1", 1)]
)
def test_similarity_join_matches_brute_force(
    spark, request, monkeypatch, threshold, common_count
):
    monkeypatch.setattr(line_dedup, "COMMON_COUNT", common_count)
    if common_count == 16:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(0)
    lines = [
        random_text(seed, rng.randrange(1, 14), vocabulary=rng.choice([9, 14, 400]))
        for seed in range(400)
    ]
    lines += [random_text(seed, 300) for seed in range(3)]
    for _ in range(400):
        words = rng.choice(lines).split()
        lines.append(
            " ".join(
                word if rng.random() < 0.9 else rng.choice(["", "x y", "z"])
                for word in words
            )
        )
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    expected = brute_force_duplicates(enumerate(texts), Fraction(threshold))
    assert (
        rows(find_duplicate_lines(make_documents(spark, texts), float(threshold)))
        == expected
    )


def test_known_duplicate_still_matches_later_longer_and_shorter_lines(
    spark, monkeypatch
):
    """Adjacent lines in a chain just meet the similarity threshold, and no other pair does."""
    monkeypatch.setattr(line_dedup, "COMMON_COUNT", 1)
    chains = [
        [random_text(seed, size) for size in (64, 80, 100, 125)[:: (-1) ** seed]]
        for seed in range(8)
    ]
    expected = [(doc_id, line_no) for doc_id in range(8) for line_no in (1, 2, 3)]
    assert (
        rows(find_duplicate_lines(make_documents(spark, map("\n".join, chains))))
        == expected
    )


def test_drops_later_duplicate_lines_and_preserves_other_data(spark):
    long_line = random_text(0, 20_000)
    texts = [
        "a b c d\n\nA  b\tc d e\r\n\nf",
        "d c b a",
        "d c b a",
        "x",
        "a b c d",
        long_line,
        f"g\n{long_line} more",
    ]
    docs = make_documents(
        spark,
        [*texts, *EDGE_CASE_TEXTS],
        [1, 2, 2, 2, None, 3, 4, *range(10, 10 + len(EDGE_CASE_TEXTS))],
    )
    result = drop_repeated_lines(with_clashing_columns(docs))
    assert not re.search("Python|Arrow", physical_plan(result))
    assert rows(
        without_clashing_columns(result)["doc_id", "text", "n_chars", "removed_lines"]
    ) == [
        (None, "a b c d", 7, []),
        (1, "a b c d\n\n\nf", 11, [2]),
        (2, "", 0, [0]),
        (3, long_line, len(long_line), []),
        (4, "g", 1, [1]),
        *(
            (10 + n, text, None if text is None else len(text), [])
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ]


def test_near_duplicate_cluster_avoids_quadratic_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    verify = line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )
    texts = [replace_word(random_text(0, 40), i % 40, f"own{i}") for i in range(2000)]
    assert find_duplicate_lines(make_documents(spark, texts)).count() == 1999
    assert sum(candidate_counts) < 20 * 2000


def test_frequency_table_is_not_copied_into_every_row(spark, monkeypatch):
    plans, original_store = [], line_dedup.store

    def capture_plan_and_store(df, *args, **kwargs):
        plans.append(physical_plan(df))
        return original_store(df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "store", capture_plan_and_store)
    find_duplicate_lines(make_documents(spark, ["a b"]))
    assert re.search(r"lambdafunction\(.*Subquery", plans[-1])


def test_handles_empty_input(spark):
    assert rows(drop_repeated_lines(make_documents(spark, []))) == []


def test_query_matches_brute_force(spark, small_tables):
    expected = brute_force_duplicates(
        rows(run_sql(small_tables, "SELECT doc_id, text FROM documents")),
        Fraction("0.8"),
    )
    result = rows(queries.deduplicated_lines(spark, small_tables))
    assert [
        (doc_id, line_no) for doc_id, *_, removed in result for line_no in removed
    ] == expected
