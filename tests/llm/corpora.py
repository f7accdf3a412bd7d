"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "One  TWO\tthree\r\nfour five",
    "İstanbul ΣΊΣΥΦΟΣ é ́x 東京 😀 a b c\x1cd\x00e",
    "it's 1234, we'll see <|endoftext|> 'd  !?",
]

# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_COLUMNS = [
    "row",
    "size",
    "block",
    "n_rows",
    "line",
    "weight",
    "count",
    "first",
    "_fields_0",
    "_findings_0",
    "a.b c",
]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return make_df(
        spark,
        [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in pairs
        ],
        SCHEMA,
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *(
            F.create_map(F.lit("own"), F.lit(name)).alias(name)
            for name in CLASHING_COLUMNS
        ),
    )


def without_clashing_columns(result: DataFrame) -> DataFrame:
    """Assert that the clashing columns passed through unchanged, then drop them."""
    table = result.toArrow()
    assert all(
        table[name].to_pylist() == [[("own", name)]] * table.num_rows
        for name in CLASHING_COLUMNS
    )
    return result.sparkSession.createDataFrame(table.drop_columns(CLASHING_COLUMNS))


def random_text(seed: int, n_words: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_word(text: str, index: int, word: str) -> str:
    words = text.split(" ")
    words[index] = word
    return " ".join(words)
