"""Tokenize text into packed token ids using a Hugging Face ``tokenizers`` file."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tallyline.llm.corpus import decodable_text
from tallyline.llm.tasks import (
    binary_array,
    concatenate_binary_groups,
    list_offsets,
    lengths_to_offsets,
    broadcast_with_worker_cache,
    make_text_udf,
    slice_text_batch,
)

# Size limit of each Python worker's LRU cache of words and their token ids.
MEMORY_BYTES = 32 * 2**20

_SLICE_BYTES = 8 * 2**20
_BYTES_PER_CALL = 2 * 2**10
_OFFSET_BYTES = 4
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})


@dataclass(frozen=True)
class PackingConfig:
    """Tokenizer file path and end-of-document token id. The file is only needed on the driver.

    Set ``by_word`` if the tokenizer drops whitespace and encodes each word independently. This produces
    the same ids but caches them per word, so a word is only re-encoded after eviction from the cache.
    """

    tokenizer_path: str
    end_id: int
    by_word: bool = False

    def id_type(self) -> np.dtype:
        """Return the little-endian dtype for token ids: uint16 if every id fits, otherwise uint32."""
        max_id = max(
            self.end_id, *Tokenizer.from_file(self.tokenizer_path).get_vocab().values()
        )
        return np.dtype("<u2" if max_id < 2**16 else "<u4")

    def packed_text(self, spark: SparkSession, id_type: np.dtype) -> Column:
        """Encode the full ``text`` as packed ids, adding no special tokens except ``end_id``. Treat null as empty."""
        tokenizer_json = Path(self.tokenizer_path).read_text(encoding="utf-8")
        get_encoder = broadcast_with_worker_cache(
            spark,
            _WordEncoder if self.by_word else _TextEncoder,
            tokenizer_json,
            id_type,
        )
        ids = make_text_udf(
            lambda texts: get_encoder().pack(texts), "binary", _SLICE_BYTES
        )(decodable_text())
        return F.concat(ids, F.lit(np.array(self.end_id, id_type).tobytes()))


class _TextEncoder:
    def __init__(self, tokenizer_json: str, id_type: np.dtype):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def pack(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _ids(self, text: str) -> np.ndarray:
        # A single-item batch limits the tokenizer to the task's own core, and the fast API skips offset tracking.
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self._id_type,
        )


class _WordEncoder(_TextEncoder):
    """Encodes many words per tokenizer call, delimited by a line feed that is registered as an added token."""

    def __init__(self, tokenizer_json: str, id_type: np.dtype):
        super().__init__(tokenizer_json, np.dtype(np.uint32))
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._separator = self._tokenizer.token_to_id("\n")
        self._packed_type = id_type
        self._known = _WORD_CACHE_SCHEMA.empty_table()

    def pack(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._split(texts)
        return concatenate_binary_groups(
            self._recall(words.dictionary.cast(pa.string())).take(words.indices),
            text_offsets,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return packed ids for distinct words, encoding only cache misses and marking all as most recently used."""
        indices = pc.index_in(self._known["word"], words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        unordered_ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(indices.is_valid()).chunks,
                self._encode(words.take(misses)),
            ]
        )
        ids = unordered_ids.take(np.concatenate([hits, misses]).argsort())

        cache = pa.concat_tables(
            [
                pa.table([words, ids], schema=_WORD_CACHE_SCHEMA),
                self._known.filter(indices.is_null()),
            ]
        )
        entry_sizes = sum(
            pc.binary_length(column).to_numpy() + _OFFSET_BYTES
            for column in cache.columns
        )
        self._known = cache[: entry_sizes.cumsum().searchsorted(MEMORY_BYTES)]
        return ids

    def _encode(self, words: pa.Array) -> pa.Array:
        batches = (
            words[row_slice].to_pylist()
            for row_slice in slice_text_batch(words, _BYTES_PER_CALL)
        )
        ids = np.concatenate(
            [self._ids(""), *(self._ids("\n".join([*batch, ""])) for batch in batches)]
        )
        is_separator = ids == self._separator
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return binary_array(
            ids[~is_separator].astype(self._packed_type), lengths_to_offsets(lengths)
        )

    @staticmethod
    def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        return words.flatten().dictionary_encode(), list_offsets(words)
