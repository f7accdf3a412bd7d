import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyline.llm import queries, simhash
from tallyline.llm.components import connected_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
    replace_word,
    without_clashing_columns,
)
from tests.support import make_df, rows, run_sql


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    root_by_node = {}
    for root in sorted(nodes):
        queue = [] if root in root_by_node else [root]
        for node in queue:
            discovered = [
                other
                for other in nodes
                if other not in root_by_node
                and (other == node or has_edge(node, other))
            ]
            root_by_node |= dict.fromkeys(discovered, root)
            queue += discovered
    return root_by_node


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize("max_distance", [1, 4, 7])
def test_spanning_edges_preserve_components_with_split_posting_lists(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "LIST_PART_ROWS", 3)
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(6)]
    for _ in range(120):
        flipped_bits = [
            8 * byte + rng.randrange(8)
            for byte in rng.sample(range(8), max_distance + rng.randint(-1, 1))
        ]
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = set(map(signed, fingerprints))
    edges = set(
        rows(
            simhash.find_spanning_edges(
                make_df(spark, zip(nodes), "fingerprint long"), max_distance
            )
        )
    )
    actual = reference_connected_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert actual == reference_connected_components(
        nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (1000, 1000),
    ]
    expected = [(node, -20) for node in range(-19, 20)] + [
        (node, 100) for node in (*range(101, 400), 999)
    ]
    assert (
        rows(connected_components(make_df(spark, edges, "a long, b long"))) == expected
    )


def test_fingerprints_and_groups_for_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "ONE", "one", "one", "alone"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 20, 20, None, None]
    expected_groups = [0, 0, 0, 0, 4, 5, 6, 7, 4, 4, 4, None]
    actual = rows(
        simhash.find_near_duplicate_groups(
            with_clashing_columns(make_documents(spark, texts, doc_ids))
        )
    )
    assert sorted(actual, key=str) == sorted(
        zip(doc_ids, map(signed, map(plain_simhash, texts)), expected_groups), key=str
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    long_text = random_text(0, 50_000)
    docs_df = make_documents(
        spark,
        [replace_word(long_text, 9, "edited"), long_text, "other", "other", long_text],
        [2, 1, 3, 3, None],
    )
    deduplicated_df = simhash.drop_near_duplicates(
        with_clashing_columns(docs_df).withColumn("fingerprint", F.lit("own"))
    )
    assert rows(without_clashing_columns(deduplicated_df)["doc_id", "fingerprint"]) == [
        (None, "own"),
        (1, "own"),
        (3, "own"),
    ]
    assert rows(simhash.drop_near_duplicates(make_documents(spark, []))) == []


def test_query_matches_brute_force(spark, small_tables):
    fingerprints = {
        doc_id: plain_simhash(text)
        for doc_id, text in rows(
            run_sql(small_tables, "SELECT doc_id, text FROM documents")
        )
    }
    roots = reference_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    ]
    assert rows(queries.near_duplicate_documents(spark, small_tables)) == expected
