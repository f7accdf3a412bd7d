"""Corpus operators exposed as full-table queries taking (spark, data_dir), with reference SQL for some results.

``data_dir`` contains the Parquet tables ``documents``, ``labels`` and ``embeddings``. Tokenizer files are
loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import (
    byte_bpe,
    language,
    line_dedup,
    mixing,
    passage_dedup,
    search,
    simhash,
    toxicity,
)
from tallyline.llm.corpus import is_held_out, read_corpus_table
from tallyline.llm.packing import PackingConfig
from tallyline.llm.token_store import write_token_store
from tallyline.sources.scratch import scratch_folder

# The most uniform mix possible with at most 1.25 epochs per source and the same token count as the corpus.
MIX_TARGET = mixing.MixTarget(entropy=1.0, max_epochs=1.25)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    return byte_bpe.read_ranks(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels outside the held-out split."""
    return toxicity.fit_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to a token store, read them back via its index, and return offsets, lengths and checksums."""
    docs = _read_documents(spark, data_dir)
    packing_config = PackingConfig(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        by_word=True,
    )
    store = write_token_store(docs, scratch_folder(spark, "tokens"), packing_config)
    return store.read(docs).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the held-out split."""
    docs = _read_documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "code_bits"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = _read_documents(spark, data_dir)
    return toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of the token ids and the decoded bytes."""
    ranks = load_multilingual_ranks(tokenizer_dir)
    return byte_bpe.decode_documents(
        byte_bpe.encode_documents(_read_documents(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors of every hundredth embedding by quantized inner product, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", search.quantize("embedding").alias("vector"))
    return search.top_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10, skip_own_id=True
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents to the target source mix, returning one row per occurrence with its epoch and position."""
    return mixing.mix_sources(_read_documents(spark, data_dir), MIX_TARGET)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines from every document and report which lines were removed."""
    cleaned = line_dedup.drop_repeated_lines(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "text",
        F.size("removed_lines").alias("n_lines_removed"),
        "removed_lines",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 50 words from every document and report the removed spans."""
    cleaned = passage_dedup.drop_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_words_removed", "spans")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asking.vec_id AS query_id, held.vec_id, list_inner_product(asking.vector, held.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors held ON asking.vec_id != held.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""
