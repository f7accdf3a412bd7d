"""Build a mixed, tokenized training corpus from a table of raw documents.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the Parquet tables, and
processes the full output of the previous stage. All but the last preserve the ``documents`` columns.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.byte_bpe import encode_documents
from tallyline.llm.corpus import read_corpus_table, apply_preserving_columns
from tallyline.llm.line_dedup import drop_repeated_lines
from tallyline.llm.mixing import mix_sources
from tallyline.llm.queries import (
    MIX_TARGET,
    train_toxicity_model,
    load_multilingual_ranks,
)
from tallyline.llm.simhash import drop_near_duplicates
from tallyline.llm.toxicity import drop_toxic
from tallyline.session import session_builder
from tallyline.sources.scratch import IterationStore, scratch_scope


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scored 0.7 or higher by a model trained on ``labels``. Null and empty texts never match."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines with similarity of at least 0.8 to an earlier line, and drop documents left empty.

    Documents that were already null or blank are kept. Rows with the same id collapse into one.
    """

    def deduplicate_lines(documents: DataFrame) -> DataFrame:
        return drop_repeated_lines(documents).filter(
            (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
        )

    return apply_preserving_columns(docs, deduplicate_lines, added=["removed_lines"])


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, including the null source. Emits one row per sampled copy."""
    return apply_preserving_columns(
        docs,
        lambda documents: mix_sources(documents, MIX_TARGET),
        added=["epoch", "position"],
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its byte-level BPE ``ids`` and ``n_tokens``. Null text yields no ids."""
    encoded = encode_documents(docs, load_multilingual_ranks())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = IterationStore(spark)
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the tokenized corpus, as Parquet"
    )
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
