import hashlib
import re

from pyspark.sql import functions as F

from tallyline.llm.merkle import (
    fingerprint_documents,
    find_first_edit,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.support import assert_rows, make_df, physical_plan, rows

PARAGRAPHS = [f"paragraph {number:02d}" for number in range(40)]


def plain_root(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sentences = re.split("(?<=[.!?] )|(?<=。)", paragraph)
        paragraph_hash = hash_node(
            "paragraph",
            "".join(hash_node("sentence", sentence) for sentence in sentences),
        )
        sections[-1] += paragraph_hash
        if not paragraph or paragraph_hash[0] in "0123":
            sections.append("")
    return hash_node(
        "document",
        "".join(hash_node("section", section) for section in sections if section),
    )


def test_root_hashes_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "one\n",
        "\n".join(PARAGRAPHS),
        "\n".join(map(str, range(50_000))),
    ]
    texts += [
        "One. Two!  Three? 四。3.5. ",
        "One.\nTwo",
        "One. \nTwo",
        "One. Two",
        ". ".join(map(str, range(20_000))),
    ]
    result = fingerprint_documents(
        with_clashing_columns(make_documents(spark, texts).repartition(2))
    )
    assert not re.search("Python|Arrow", physical_plan(result))
    roots = rows(without_clashing_columns(result.drop("tree"))["doc_id", "fingerprint"])
    assert roots == list(enumerate(map(plain_root, texts)))
    assert len({root for _, root in roots}) == len({text or "" for text in texts})
    assert rows(fingerprint_documents(make_documents(spark, []))) == []


def test_tree_similarity_and_first_edit(spark):
    cases = [
        (None, "", 1.0, None),
        ("abc\nde", "abc\nde", 1.0, None),
        ("abc\nde", "abc\nxy", 8 / 15, 1),
        ("abc\nde", "de\nabc", 14 / 15, 0),
        ("abc\nde", "abc", 8 / 12, 1),
        ("abc\n", "abc\n\nx", 10 / 13, 2),
        ("abc", "xyz", 0.0, 0),
        ("One. Two? Three", "One. Two? Other", 24 / 37, 0),
        ("One. Two", "One. \nTwo", 20 / 22, 0),
        (
            "\n".join(PARAGRAPHS),
            "\n".join(PARAGRAPHS[:29] + PARAGRAPHS[30:]),
            2 * 39 * 13 / (79 * 13 + 1),
            29,
        ),
    ]
    pairs = make_df(spark, [case[:2] for case in cases], "old string, new string")
    trees = pairs.select(
        "*", build_merkle_tree("old").alias("a"), build_merkle_tree("new").alias("b")
    )
    assert_rows(
        trees.select(
            "old",
            "new",
            tree_similarity(F.col("a"), F.col("b")),
            find_first_edit(F.col("a"), F.col("b")),
        ),
        cases,
    )


def test_locates_edits_from_differing_subtrees(spark):
    edited = [
        *PARAGRAPHS[:5],
        "inserted",
        *PARAGRAPHS[5:30],
        "changed",
        *PARAGRAPHS[31:],
    ]
    old = make_documents(
        spark,
        ["\n".join(PARAGRAPHS), "same", "gone", "gone", "no id"],
        [0, 1, 2, 2, None],
    )
    new = make_documents(spark, ["\n".join(edited), "same"])
    assert rows(
        locate_edits(fingerprint_documents(old), fingerprint_documents(new))
    ) == [
        (0, "added", 5, 8),
        (0, "added", 31, 7),
        (0, "removed", 30, 12),
        (2, "removed", 0, 4),
    ]
