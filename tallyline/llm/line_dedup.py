"""Exact and near-duplicate line removal using an exact set-similarity join.

Each line is treated as a set of lowercased words. A line is a duplicate if its Jaccard similarity to
any earlier line in the corpus, ordered by (``doc_id``, ``line_no``), meets the threshold. The earlier
line may itself be a duplicate, so the result does not depend on the order in which matches are found.

1. Lines with the same words in the same order are exact duplicates, and only the first is kept. The
   words of each remaining line are sorted by ascending frequency across those lines.
2. Prefix filtering: similar lines must share a word in their prefixes (their rarest words), and the
   shorter line needs an even shorter prefix. Lines are joined on prefix words, and the join applies
   length, positional and bitmap filters.
3. The remaining candidate pairs are verified against their actual words.

One match is enough to mark a line as a duplicate, so each line is checked against its most likely
candidates first, and only unresolved lines are compared with the rest. A cluster of a million near
duplicates therefore costs a million pairs rather than a quadratic number. Everything runs as
DataFrame expressions.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import (
    let,
    deduplicate_by_doc_id,
    join_annotations,
    replace_text,
    split_words,
)
from tallyline.operators.joins import join_summary, broadcast_if_small
from tallyline.sources.scratch import (
    UNCOMPRESSED_OPTIONS,
    materialize,
    materialize_result,
    scratch_folder,
    scratch_scope,
    store,
)

# Number of hash buckets for word counts, which bounds the lookup table sent to every task. Collisions inflate
# word frequencies. That can add candidates but never loses matches, as the join is exact for any word ordering.
FREQUENCY_BUCKETS = 2**20
# At roughly this count or above, a word's posting list may contain a large cluster of near duplicates.
COMMON_COUNT = 256

_CLASSES_PER_DOUBLING = 2
_HASH_BITS = 32
_LONG_LINE = 64
_BUCKETS_PER_PAGE = 2**10
_LINE = ["doc_id", "line_no"]
_EARLIER = ["earlier_doc_id", "earlier_line_no"]
_DIGESTS = ["digest", "second_digest"]
_POSTED = [*_LINE, "size", "rest", "bits", "half_bits"]


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` and list their 0-based numbers in ``removed_lines``.

    ``text`` is split on line feeds. Lines without words and null texts are preserved. If all of a document's
    lines are removed, it is kept with empty text. Rows are first deduplicated by id (see
    ``deduplicate_by_doc_id``), and rows with a null id pass through unchanged.
    """
    docs = deduplicate_by_doc_id(docs)
    per_document = find_duplicate_lines(docs, threshold).groupBy("doc_id")
    annotated = join_annotations(
        docs,
        per_document.agg(
            F.sort_array(F.collect_list("line_no")).alias("removed_lines")
        ),
    )
    removed = F.col("removed_lines")

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = F.when(removed.isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), rebuild_text)
    )
    return replace_text(annotated, text).withColumn(
        "removed_lines", F.coalesce(removed, F.array())
    )


def find_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return ``doc_id`` and ``line_no`` for each line whose similarity to an earlier line meets ``threshold``.

    Ids in ``docs`` must be unique. Rows with a null id are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], not {threshold}")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select("doc_id", F.col("text").cast("string")).filter(
        F.col("doc_id").isNotNull()
    )

    def compute_duplicates() -> DataFrame:
        duplicates_path, lines_path = (
            scratch_folder(docs.sparkSession, purpose)
            for purpose in ("copies", "lines")
        )
        with scratch_scope():
            hashed_lines = materialize(_hash_lines(texts), **UNCOMPRESSED_OPTIONS)
            exact_duplicates = store(
                _find_exact_duplicates(hashed_lines), duplicates_path
            )
            unique_lines = hashed_lines.join(
                broadcast_if_small(exact_duplicates), _LINE, "left_anti"
            )
            signatures = store(
                _build_line_signatures(unique_lines, min_similarity),
                lines_path,
                **UNCOMPRESSED_OPTIONS,
            )
        return exact_duplicates.union(
            _find_near_duplicate_lines(signatures, texts, min_similarity)
        )

    return materialize_result(docs.sparkSession, compute_duplicates)


def _tokenize_line(line: Column) -> Column:
    return split_words(F.lower(line), gaps="\t\r")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each line's distinct ``words`` as 32-bit hashes, plus two line digests (null if it has no words).

    Words whose 32-bit hashes collide are still counted separately, so collisions can only add candidates.
    """
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    hashes, size = F.col("hashes"), F.size("hashes")
    return lines.withColumn(
        "hashes",
        F.array_distinct(
            F.transform(_tokenize_line(F.col("line")), lambda word: F.xxhash64(word))
        ),
    ).select(
        *_LINE,
        *(
            F.when(size > 0, F.xxhash64(F.lit(name), hashes)).alias(name)
            for name in _DIGESTS
        ),
        F.transform(hashes, lambda word: F.hash(word)).alias("words"),
    )


def _find_exact_duplicates(hashed_lines: DataFrame) -> DataFrame:
    lines = hashed_lines.select(*_LINE, *_DIGESTS).dropna()
    line_key = F.struct(*_LINE)
    groups = lines.groupBy(*_DIGESTS).agg(
        F.min(line_key).alias("first"), F.count("*").alias("n_rows")
    )
    return (
        join_summary(lines, groups.filter("n_rows > 1"), _DIGESTS)
        .filter(F.col("first") != line_key)
        .select(*_LINE)
    )


def _frequency_bin(count: Column) -> Column:
    return F.floor(F.log2(F.greatest(count, F.lit(1))) * _CLASSES_PER_DOUBLING)


def _word_bucket(word: Column) -> Column:
    return word.bitwiseAND(FREQUENCY_BUCKETS - 1)


def _build_frequency_table(lines: DataFrame) -> DataFrame:
    """Build a single-row lookup table with an array mapping each word bucket to its log-scale frequency bin."""
    counts = (
        lines.select(F.explode("words").alias("word"))
        .groupBy(_word_bucket(F.col("word")).alias("bucket"))
        .count()
    )
    buckets = (
        lines.sparkSession.range(FREQUENCY_BUCKETS)
        .selectExpr("int(id) AS bucket")
        .join(counts, "bucket", "left")
    )

    def collect_sorted(sort_key: str, value: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct(sort_key, value.alias("value"))))[
            "value"
        ]

    pages = buckets.groupBy(
        F.floor(F.col("bucket") / _BUCKETS_PER_PAGE).alias("page")
    ).agg(
        collect_sorted("bucket", _frequency_bin(F.col("count")).cast("tinyint")).alias(
            "classes"
        )
    )
    return pages.agg(
        F.flatten(collect_sorted("page", F.col("classes"))).alias("classes")
    )


def _build_line_signatures(lines: DataFrame, least: Fraction) -> DataFrame:
    """Compute each line's ``size``, ``prefix`` tokens (its rarest words) and bitmap signatures.

    Each word toggles one bit of the 64-bit ``bits`` bitmap. That is a weak filter for long lines, so they
    also get ``half_bits``, built only from words with a negative hash.
    """
    words = F.col("words")
    size = F.size("words")
    zero = F.lit(0).cast("long")

    def to_token(word: Column) -> Column:
        frequency_bin = F.col("classes")[_word_bucket(word)].cast("long")
        # Non-nullable elements let Spark use a primitive array sort.
        return F.coalesce(F.shiftleft(frequency_bin, _HASH_BITS) + word, zero)

    def build_bitmap(bit_fn: Callable[[Column], Column]) -> Column:
        shift = partial(F.call_function, "shiftleft")
        return F.aggregate(
            words, zero, lambda acc, word: acc.bitwiseXOR(shift(bit_fn(word), word))
        )

    max_missing = F.floor(
        size.cast("long") * (least.denominator - least.numerator) / least.denominator
    ).cast("int")
    return lines.withColumn(
        "classes", materialize(_build_frequency_table(lines)).scalar()
    ).select(
        *_LINE,
        size.alias("size"),
        F.slice(F.sort_array(F.transform(words, to_token)), 1, max_missing + 1).alias(
            "prefix"
        ),
        build_bitmap(lambda _: zero + 1).alias("bits"),
        F.when(
            size >= _LONG_LINE, build_bitmap(lambda word: (word < 0).cast("long"))
        ).alias("half_bits"),
    )


def _find_near_duplicate_lines(
    signatures: DataFrame, texts: DataFrame, least: Fraction
) -> DataFrame:
    """Return the lines in ``signatures`` that are near duplicates of an earlier line in it."""
    is_common = F.shiftright("token", _HASH_BITS) >= _frequency_bin(F.lit(COMMON_COUNT))
    rare = _postings(signatures).filter(~is_common)
    common = _postings(signatures).filter(is_common)

    rare_pairs = materialize(
        _filter_candidate_pairs(
            _join_postings(rare, rare, ["token"]), least, _is_left_later()
        ).distinct()
    )
    earliest = (
        rare_pairs.groupBy(*_LINE)
        .agg(F.min(F.struct(*_EARLIER)).alias("first"))
        .select(*_LINE, "first.*")
    )
    matched = broadcast_if_small(
        _verified(
            earliest.union(_find_first_posting_candidates(common, least)), texts, least
        )
    )

    flagged = signatures.join(
        matched.withColumn("is_settled", F.lit(True)), _LINE, "left"
    ).fillna({"is_settled": False})
    common_pairs = _find_unresolved_candidates(
        _postings(flagged).filter(is_common), least
    )
    return matched.union(
        _verified(
            rare_pairs.join(matched, _LINE, "left_anti").union(common_pairs),
            texts,
            least,
        )
    )


def _postings(signatures: DataFrame) -> DataFrame:
    postings = signatures.select("*", F.posexplode("prefix").alias("position", "token"))
    return postings.withColumn("rest", F.col("size") - F.col("position")).drop(
        "prefix", "position"
    )


def _join_postings(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join postings on ``keys``, aliased ``one`` and ``other``. A sort-merge join lets Spark split skew on either side."""
    return left.alias("one").join(right.alias("other").hint("merge"), keys)


def _find_unresolved_candidates(postings: DataFrame, least: Fraction) -> DataFrame:
    """Return candidate pairs whose later line is not yet a known duplicate. Two known duplicates are never joined.

    The shorter line of a pair needs at least as much overlap as it would with a line of its own size.
    This prunes the second half of its prefix, whose words have the longest posting lists.
    """
    join_sides = F.when(F.col("is_settled"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    longer = postings.withColumn("side", F.col("is_settled"))
    shorter = postings.filter(
        _meets_similarity_threshold(F.col("rest"), 2 * F.col("size"), least)
    )
    joined = _join_postings(
        longer, shorter.withColumn("side", F.explode(join_sides)), ["token", "side"]
    )
    later_is_longer = _is_left_later() & ~F.col("one.is_settled")
    later_is_shorter = (
        ~_is_left_later()
        & ~F.col("other.is_settled")
        & (F.col("one.size") > F.col("other.size"))
    )
    return _filter_candidate_pairs(
        joined.filter("one.size >= other.size"),
        least,
        later_is_longer | later_is_shorter,
    )


def _line_position(side: str) -> Column:
    return F.struct(*(F.col(f"{side}.{name}").alias(name) for name in _LINE))


def _is_left_later() -> Column:
    return _line_position("one") > _line_position("other")


def _find_first_posting_candidates(postings: DataFrame, least: Fraction) -> DataFrame:
    """Return candidate pairs whose earlier line is the first in its posting list."""
    packed = postings.select("token", *_LINE, F.struct(*_POSTED).alias("one"))
    heads = packed.groupBy("token").agg(
        F.min("one").alias("other"), F.count("*").alias("n_rows")
    )
    return _filter_candidate_pairs(
        join_summary(packed, heads.filter("n_rows > 1"), ["token"]),
        least,
        _is_left_later(),
    )


def _filter_candidate_pairs(
    pairs: DataFrame, least: Fraction, condition: Column
) -> DataFrame:
    """Apply ``condition`` and the length, positional and bitmap filters, returning pairs with the later line first.

    A similar pair always passes the filters at its rarest shared word. ``rest`` counts the words from there on.
    """
    left, right = (
        {name: F.col(f"{side}.{name}") for name in _POSTED} for side in ("one", "other")
    )
    min_size, max_size = (
        fn(left["size"], right["size"]).cast("long") for fn in (F.least, F.greatest)
    )
    length_filter = min_size * least.denominator >= max_size * least.numerator
    position_filter = _meets_similarity_threshold(
        F.least(left["rest"], right["rest"]), min_size + max_size, least
    )

    # A word found in only one line flips at most one bit in its half's bitmap, so the Hamming distance
    # is a lower bound on the size of the symmetric difference.
    diff_bits = left["bits"].bitwiseXOR(right["bits"])
    half_diff_bits = F.coalesce(
        left["half_bits"].bitwiseXOR(right["half_bits"]), F.lit(0)
    )
    hamming_dist = F.bit_count(half_diff_bits) + F.bit_count(
        diff_bits.bitwiseXOR(half_diff_bits)
    )
    bitmap_filter = _meets_similarity_threshold(
        min_size + max_size - hamming_dist, 2 * (min_size + max_size), least
    )

    positions = _line_position("one"), _line_position("other")
    candidates = pairs.filter(
        length_filter & position_filter & bitmap_filter & condition
    )
    ordered_pairs = candidates.select(
        F.greatest(*positions).alias("later"), F.least(*positions).alias("earlier")
    )
    return ordered_pairs.select("later.*", "earlier.*").toDF(*_LINE, *_EARLIER)


def _meets_similarity_threshold(
    overlap: Column, sizes: Column, least: Fraction
) -> Column:
    """Check for Jaccard similarity >= ``least`` in integer arithmetic, given the overlap and summed set ``sizes``."""
    return (
        overlap.cast("long") * (least.numerator + least.denominator)
        >= sizes.cast("long") * least.numerator
    )


def _verified(pairs: DataFrame, texts: DataFrame, least: Fraction) -> DataFrame:
    """Verify candidate pairs and return the later line of each match. Only lines in ``pairs`` are re-read."""
    pairs = materialize(pairs.distinct())
    line_keys = pairs.select(*_LINE).union(pairs.select(*_EARLIER))
    line_keys = broadcast_if_small(
        line_keys.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted"))
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line_no: F.struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        )

    def join_condition(side: str, pair_keys: list[str]) -> list[Column]:
        return [
            F.col(f"{side}.{key}") == F.col(f"pair.{name}")
            for key, name in zip(_LINE, pair_keys, strict=True)
        ]

    lines = texts.join(line_keys, "doc_id").select(
        "doc_id", F.inline(let(F.split("text", "\n"), select_lines))
    )
    word_sets = materialize(lines).select(
        *_LINE, F.array_distinct(_tokenize_line(F.col("line"))).alias("words")
    )
    # Using the same column names in both joins lets Spark tokenize and shuffle the lines only once.
    joined = (
        pairs.alias("pair")
        .join(word_sets.alias("own"), join_condition("own", _LINE))
        .join(word_sets.alias("other"), join_condition("other", _EARLIER))
    )
    left = F.col("own.words")
    right = F.col("other.words")
    is_similar = _meets_similarity_threshold(
        F.size(F.array_intersect(left, right)), F.size(left) + F.size(right), least
    )
    return joined.filter(is_similar).select("pair.doc_id", "pair.line_no").distinct()
