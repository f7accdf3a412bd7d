"""Document fingerprinting with Merkle trees over paragraphs and sections.

Text is split into paragraphs on line feeds. Sections use content-defined chunking: a section ends at
an empty paragraph or one whose digest is below a threshold (about one in four), so an insertion does
not affect other sections. The leaves are sentences, so a small edit does not make an entire long
paragraph look new. A node's digest is the SHA-256 of its level and its children's digests.

Equal roots mean equal texts, and edits are located by following the branches that differ. Everything
runs as DataFrame expressions, in time linear in the text length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column
from tallyline.llm.corpus import let

# A quarter of all hexadecimal digests sort before this.
_SECTION_BOUNDARY_THRESHOLD = "4"
# Sentence delimiters. The end of a paragraph also ends a sentence.
_SENTENCE_TERMINATORS = (". ", "! ", "? ", "。")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add ``tree`` (see ``build_merkle_tree``) and its root digest as ``fingerprint``. Only ``text`` is read."""
    return docs.withColumn("tree", build_merkle_tree("text")).withColumn(
        "fingerprint", F.col("tree.root")
    )


def build_merkle_tree(text: ColumnOrName) -> Column:
    """Build a Merkle tree as a struct of ``root`` and ``sections``. Each section has ``digest`` and ``paragraphs``.

    Each paragraph has ``digest``, a 0-based ``number``, ``n_chars`` and ``sentences``. Each sentence has
    ``digest`` and ``n_chars``. Null text is treated as empty, which yields one empty paragraph.
    """

    def build_paragraph_node(paragraph: Column, index: Column) -> Column:
        def build_parent(sentences: Column) -> Column:
            digest = _parent_digest("paragraph", sentences).alias("digest")
            n_chars = F.length(paragraph)
            return F.struct(
                digest,
                index.alias("number"),
                n_chars.alias("n_chars"),
                sentences.alias("sentences"),
            )

        return let(_build_sentence_nodes(paragraph), build_parent)

    def build_root(sections: Column) -> Column:
        return F.struct(
            _parent_digest("document", sections).alias("root"),
            sections.alias("sections"),
        )

    paragraphs = F.split(F.coalesce(as_column(text).cast("string"), F.lit("")), "\n")
    return let(
        let(F.transform(paragraphs, build_paragraph_node), _build_section_nodes),
        build_root,
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Dice similarity of two trees' sentences, weighted by character count, from 0 to 1.

    Each distinct sentence counts once, with one extra character for its boundary. Differing roots add 1
    to the denominator, so only identical texts score 1.
    """

    def weight(leaves: Column) -> Column:
        sizes = F.transform(
            leaves, lambda leaf: F.substring_index(leaf, " ", 1).cast("long") + 1
        )
        return F.aggregate(sizes, F.lit(0).cast("long"), lambda acc, size: acc + size)

    def dice_score(pair: Column) -> Column:
        return (
            2
            * weight(F.array_intersect(pair[0], pair[1]))
            / (weight(pair[0]) + weight(pair[1]) + 1)
        )

    return F.when(left["root"] == right["root"], 1.0).otherwise(
        let(F.array(_distinct_leaves(left), _distinct_leaves(right)), dice_score)
    )


def find_first_edit(left: Column, right: Column) -> Column:
    """Return the index of the first paragraph that differs between two trees, or null if they are equal.

    Only paragraphs in the first pair of differing sections are compared.
    """

    def search_section(index: Column) -> Column:
        left_nodes, right_nodes = (
            F.get(tree["sections"], index)["paragraphs"] for tree in (left, right)
        )
        return F.coalesce(left_nodes, right_nodes)[0]["number"] + F.coalesce(
            _find_first_difference(left_nodes, right_nodes), F.lit(0)
        )

    return F.when(
        left["root"] != right["root"],
        let(
            _find_first_difference(left["sections"], right["sections"]), search_section
        ),
    )


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two outputs of ``fingerprint_documents`` without reading their text.

    Returns ``doc_id``, ``change``, ``paragraph_no`` and ``n_chars`` for each ``added`` or ``removed``
    paragraph, meaning one that is in a changed section and in none of the other version's changed
    sections. A document present on only one side is reported as entirely added or removed. Duplicate
    rows count once, and rows with a null id are ignored.
    """
    sides = [
        side.filter(F.col("doc_id").isNotNull()).select(
            "doc_id", F.col("tree.root").alias("digest"), "tree.sections"
        )
        for side in (old, new)
    ]
    for children_col in ("sections", "paragraphs"):
        sides = [
            side.select("doc_id", F.inline(children_col))
            for side in _drop_matching_digests(*sides)
        ]
    removed, added = (
        side.select(
            "doc_id",
            F.lit(change).alias("change"),
            F.col("number").alias("paragraph_no"),
            "n_chars",
        )
        for side, change in zip(
            _drop_matching_digests(*sides), ("removed", "added"), strict=True
        )
    )
    return removed.union(added).distinct()


def _drop_matching_digests(
    old: DataFrame, new: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return old.join(new, ["doc_id", "digest"], "left_anti"), new.join(
        old, ["doc_id", "digest"], "left_anti"
    )


def _digest(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _parent_digest(level: str, children: Column) -> Column:
    return _digest(level, F.array_join(children["digest"], ""))


def _build_sentence_nodes(paragraph: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return F.struct(
            _digest("sentence", sentence).alias("digest"),
            F.length(sentence).alias("n_chars"),
        )

    for terminator in _SENTENCE_TERMINATORS:
        paragraph = F.replace(paragraph, F.lit(terminator), F.lit(f"{terminator}\n"))
    return F.transform(F.split(paragraph, "\n"), build_leaf)


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_last = paragraph["number"] == F.size(paragraphs) - 1
        return (
            (paragraph["n_chars"] == 0)
            | (paragraph["digest"] < _SECTION_BOUNDARY_THRESHOLD)
            | is_last
        )

    def split_sections(end_indices: Column) -> Column:
        def slice_section(end: Column, section_idx: Column) -> Column:
            start = F.coalesce(F.get(end_indices, section_idx - 1) + 1, F.lit(0))
            return F.transform(F.sequence(start, end), lambda index: paragraphs[index])

        return F.transform(end_indices, slice_section)

    def build_node(children: Column) -> Column:
        return F.struct(
            _parent_digest("section", children).alias("digest"),
            children.alias("paragraphs"),
        )

    return F.transform(
        let(F.filter(paragraphs, is_section_end)["number"], split_sections), build_node
    )


def _distinct_leaves(tree: Column) -> Column:
    """Return distinct sentences as ``<n_chars> <digest>``. Spark intersects strings by hashing, but not structs."""
    leaves = F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])
    return F.array_distinct(
        F.transform(
            leaves, lambda leaf: F.concat_ws(" ", leaf["n_chars"], leaf["digest"])
        )
    )


def _find_first_difference(left_nodes: Column, right_nodes: Column) -> Column:
    matches = F.zip_with(
        left_nodes["digest"],
        right_nodes["digest"],
        lambda left, right: left.eqNullSafe(right),
    )
    return F.array_position(matches, False).cast("int") - 1
