"""Score document toxicity from the clauses matched by ``AbuseGrammar``.

Labelled documents are used to learn insult stems missing from the lexicon, and to fit a logistic
regression that maps total clause weight and text length to a probability.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyline.llm.abuse_grammar import AbuseGrammar
from tallyline.llm.corpus import (
    decodable_text,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from tallyline.llm.tasks import broadcast_with_worker_cache, make_text_udf
from tallyline.sources.scratch import materialize_with_metrics, scratch_scope

THRESHOLD = 0.7

_CLAUSES_TYPE = "array<struct<clause: string, kind: string, weight: double>>"
_SLICE_BYTES = 8 * 2**20

_SHORTEST_STEM, _LONGEST_STEM = 4, 12
_MAX_CANDIDATES = 2000
_MIN_PRECISION = 0.75
# A toxic document counts as covered once its total match weight reaches this value.
_COVERAGE_WEIGHT = 3.0

_PRIOR_STRENGTH = 0.2
_FIT_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Additional insult stems and logistic regression coefficients. The defaults work without training.

    The coefficients correspond to the intercept, the log of the total clause weight, and the log of
    the text length. The length feature is zero when no clause matches.
    """

    insult_stems: tuple[str, ...] = ()
    coefficients: tuple[float, float, float] = (-4.0, 5.0, -0.3)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the matched ``clauses``, using only the full ``text``.

    Text with no matches, including null or empty text, gets the model's baseline score.
    """
    temp_col = unique_column_name(docs, "matched")
    matched = docs.withColumn(
        temp_col, _match_clauses(docs.sparkSession, model.insult_stems)
    )
    terms = zip(model.coefficients, _features(F.col(temp_col)), strict=True)
    score = 1 / (
        1 + F.exp(-sum(coefficient * feature for coefficient, feature in terms))
    )
    return with_struct_fields(
        matched, F.struct(score.alias("score"), F.col(temp_col).alias("clauses"))
    ).drop(temp_col)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where(F.col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` labelled ids are sampled by hash, which bounds all broadcast and collected
    data. Duplicate texts count as one example, labelled toxic if any duplicate is. Returns the default
    model unless both classes are present.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    unique_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    unique_texts = unique_docs.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    with scratch_scope():
        examples, counts = materialize_with_metrics(
            unique_texts, all=F.count("*"), toxic=F.count_if(F.col("toxic") == 1)
        )
        if not 0 < counts["toxic"] < counts["all"]:
            return ToxicityModel()
        stems = _select_covering_stems(
            examples.where("toxic = 1"), _find_candidate_stems(examples)
        )
        matched = examples.withColumn(
            "clauses", _match_clauses(docs.sparkSession, stems)
        )
        training_data = np.array(
            sorted(matched.select(*_features(F.col("clauses")), "toxic").collect())
        )
    return ToxicityModel(
        stems, _fit_logistic_regression(training_data[:, :-1], training_data[:, -1])
    )


def _match_clauses(spark: SparkSession, insult_stems: tuple[str, ...]) -> Column:
    """Return a column of the clauses that the grammar matches in ``text``."""
    get_grammar = broadcast_with_worker_cache(spark, AbuseGrammar, insult_stems)
    result_type = to_arrow_type(DataType.fromDDL(_CLAUSES_TYPE))

    def match(texts: pa.Array) -> pa.Array:
        split = pc.split_pattern(pc.utf8_lower(texts), "\n")
        lines = pa.table(
            {"text": pc.list_parent_indices(split), "line": split.flatten()}
        )
        candidates = lines.filter(
            pc.match_substring_regex(
                lines["line"], "|".join(map(re.escape, get_grammar().triggers))
            )
        )
        clauses = [[] for _ in range(len(texts))]
        for doc_idx, line in zip(
            candidates["text"].to_pylist(), candidates["line"].to_pylist(), strict=True
        ):
            clauses[doc_idx].extend(get_grammar().clauses(line))
        return pa.array(clauses, result_type)

    return make_text_udf(match, _CLAUSES_TYPE, _SLICE_BYTES)(decodable_text())


def _total_weight(clauses: Column) -> Column:
    return F.aggregate(
        clauses["weight"], F.lit(0.0), lambda total, weight: total + weight
    )


def _features(clauses: Column) -> list[Column]:
    log_length = F.when(
        F.size(clauses) > 0, F.log1p(F.octet_length(text_or_empty()) / 100)
    ).otherwise(0.0)
    return [F.lit(1.0), F.log1p(_total_weight(clauses)), log_length]


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.lower("text"), F.lit(rf"\p{{L}}{{{_SHORTEST_STEM},}}"), 0
    )


def _word_prefixes(word: Column) -> Column:
    lengths = F.sequence(
        F.lit(_SHORTEST_STEM), F.least(F.length(word), F.lit(_LONGEST_STEM))
    )
    return F.transform(lengths, lambda length: F.left(word, length))


def _find_candidate_stems(examples: DataFrame) -> dict[str, float]:
    """Return the stems significantly overrepresented in toxic documents, mapped to their precision."""
    occurrences = examples.select(
        "toxic", F.explode(F.array_distinct(_extract_words())).alias("word")
    )
    word_counts, totals = materialize_with_metrics(
        occurrences.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.count("*").alias("uses")
        ),
        words=F.count("*"),
        toxic=F.sum("toxic"),
        uses=F.sum("uses"),
    )
    if (
        not totals["words"]
        or not 0 < (base_rate := totals["toxic"] / totals["uses"]) < 1
    ):
        return {}
    stems = word_counts.select(
        F.explode(_word_prefixes(F.col("word"))).alias("stem"), "toxic", "uses"
    )
    stem_counts = stems.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")
    )
    toxic = F.col("toxic")
    clean = F.col("uses") - F.col("toxic")
    precision = F.col("toxic") / F.col("uses")
    # Log-likelihood ratio. With this many comparisons, one word could reach log(vocabulary size) by chance.
    llr = toxic * F.log(precision / base_rate) + F.coalesce(
        clean * F.log((1 - precision) / (1 - base_rate)), F.lit(0)
    )
    significant = stem_counts.where(
        (precision > max(_MIN_PRECISION, base_rate))
        & (llr >= math.log(totals["words"]))
    )
    return dict(
        significant.orderBy(llr.desc(), "stem")
        .limit(_MAX_CANDIDATES)
        .select("stem", precision)
        .collect()
    )


def _select_covering_stems(
    toxic_docs: DataFrame, candidates: dict[str, float]
) -> tuple[str, ...]:
    """Select stems by greedy set cover over the toxic documents that are not yet covered.

    This skips benign words that only happen to appear in near-duplicates of one toxic document.
    Ties are broken in favour of the longest stem.
    """
    stems = sorted(candidates, key=lambda stem: (-len(stem), stem))
    if not stems:
        return ()
    matched = toxic_docs.withColumn(
        "clauses", _match_clauses(toxic_docs.sparkSession, ())
    )
    uncovered_docs = matched.withColumn(
        "lack", _COVERAGE_WEIGHT - _total_weight(F.col("clauses"))
    ).where("lack > 0")
    words = uncovered_docs.select(
        "doc_id", "lack", F.explode(_extract_words()).alias("word")
    )
    occurrences = words.select(
        "doc_id", "lack", F.explode(_word_prefixes(F.col("word"))).alias("stem")
    )
    stem_lookup = toxic_docs.sparkSession.createDataFrame(
        pa.table({"stem": stems, "number": range(len(stems))})
    )
    table = (
        occurrences.join(F.broadcast(stem_lookup), "stem")
        .groupBy("doc_id", "lack", "number")
        .count()
        .toArrow()
    )

    table = table.sort_by([("doc_id", "ascending"), ("number", "ascending")])
    _, first_rows, doc_idx = np.unique(
        table["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    stem_idx = table["number"].to_numpy()
    counts = table["count"].to_numpy()
    deficits = table["lack"].to_numpy()[first_rows]
    weights = np.array([candidates[stem] for stem in stems]) ** 2
    selected = []
    while (
        gains := weights
        * np.bincount(stem_idx, np.minimum(counts, deficits[doc_idx]), len(stems))
    ).max() > _COVERAGE_WEIGHT:
        is_selected = stem_idx == gains.argmax()
        deficits[doc_idx[is_selected]] = np.maximum(
            deficits[doc_idx[is_selected]] - counts[is_selected], 0
        )
        selected.append(stems[gains.argmax()])
        weights[[stem.startswith(selected[-1]) for stem in stems]] = 0
        # Score prefixes of the selected stem only on the occurrences it does not already cover.
        covered_counts = np.bincount(
            doc_idx[is_selected], counts[is_selected], len(deficits)
        )
        is_prefix = np.array([selected[-1].startswith(stem) for stem in stems])
        counts = counts - is_prefix[stem_idx] * covered_counts[doc_idx]
    return tuple(sorted(selected))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit logistic regression by damped Newton steps, with weak L2 regularization towards the defaults."""
    prior = np.array(ToxicityModel().coefficients)
    coefficients = prior.copy()
    for _ in range(_FIT_STEPS):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (predicted - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefficients.tolist())
