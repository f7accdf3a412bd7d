"""Store a tokenized corpus as raw binary shards, with an index for constant-time document lookup.

A store is a directory with the following files. All binary values are little-endian.

- ``shard-N.ids`` contains only token ids, so a trainer can memory-map it. Reading the shards in
  order of N yields the documents in ascending ``doc_id`` order.
- ``index-N.mph`` indexes the document ids that hash to partition N. It contains the key count, the
  pilots of a minimal perfect hash function, and one slot per id with its fingerprint, shard, offset
  and length. A lookup reads one pilot and one slot. The fingerprint check has no false positives.
- ``manifest.json`` records the token id width and the size of each shard. It is written last as a
  commit marker, so a directory without it is not a valid store.

Tasks read and write these files directly through Arrow file systems. Each file is written to a
temporary path and then renamed, and task output is deterministic, so retries are idempotent.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm import perfect_hash
from tallyline.llm.corpus import (
    deduplicate_by_doc_id,
    range_partition_index,
    compute_range_boundaries,
)
from tallyline.llm.hashing import SEED, hash_int64
from tallyline.llm.packing import PackingConfig
from tallyline.llm.tasks import (
    binary_array,
    byte_view,
    slice_by_size,
    lengths_to_offsets,
)
from tallyline.operators.batches import iter_blocks, find_run_boundaries
from tallyline.session import shuffle_partitions
from tallyline.sources.paths import locate, require_path
from tallyline.sources.scratch import materialize, scratch_scope

_MANIFEST = "manifest.json"
_KEY_COUNT = np.dtype("<u8")
_SLOT = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<i4"), ("shard", "<i4")]
)
_PLACES = "doc_id long, shard int, offset long, n_tokens int"
_FINGERPRINT_SALT = -2
_KEYS_PER_LOOKUP = 2**20
_TOKENS_PER_READ = 2**21


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store, returned by ``write_token_store`` or ``TokenStore.open``."""

    folder: str
    id_bytes: int
    shard_tokens: tuple[int, ...]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store at an absolute path or a URI."""
        with _open_file(folder, _MANIFEST) as file:
            manifest = json.load(file)
        return cls(folder, manifest["id_bytes"], tuple(manifest["shard_tokens"]))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if not found. Uses four small reads and no Spark job."""
        if not self.shard_tokens:
            return None
        keys = np.array([doc_id], "<i8")
        partition_id = (xxhash.xxh64_intdigest(keys.tobytes(), SEED) >> 1) % len(
            self.shard_tokens
        )
        for location in self._look_up(partition_id, keys).to_pylist():
            with _open_file(self.folder, _shard_name(location["shard"])) as file:
                return _read_array(
                    file,
                    location["offset"] * self.id_bytes,
                    self._id_type,
                    location["n_tokens"],
                )
        return None

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return ``shard``, ``offset`` and ``n_tokens`` for each distinct indexed ``doc_id`` in ``keys``."""
        if not self.shard_tokens:
            return keys.sparkSession.createDataFrame([], _PLACES)
        doc_ids = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        with_partition_id = doc_ids.withColumn(
            "part", _index_partition_id(len(self.shard_tokens))
        )
        partitioned = with_partition_id.repartitionById(
            len(self.shard_tokens), "part"
        ).sortWithinPartitions("part")
        return partitioned.mapInArrow(self._look_up_batches, _PLACES)

    def read(self, keys: DataFrame) -> DataFrame:
        """Read the documents found by ``locate`` as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's global token offset. ``ids`` is a binary column of unsigned
        little-endian 32-bit token ids, regardless of their stored width.
        """
        locations = self.locate(keys).repartitionById(
            max(len(self.shard_tokens), 1), "shard"
        )
        sorted_locations = locations.sortWithinPartitions("shard", "offset")
        return sorted_locations.mapInArrow(
            self._read_batches, "doc_id long, start long, n_tokens long, ids binary"
        )

    @property
    def _id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    @cached_property
    def _shard_starts(self) -> np.ndarray:
        return lengths_to_offsets(self.shard_tokens)

    def _look_up_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for partition_id, keys in _iter_key_chunks(batches, "part"):
            yield self._look_up(partition_id, keys["doc_id"].to_numpy())

    def _look_up(self, partition_id: int, keys: np.ndarray) -> pa.RecordBatch:
        with _open_file(self.folder, _index_name(partition_id)) as file:
            n_keys = int(_read_array(file, 0, _KEY_COUNT, 1)[0])
            keys = keys if n_keys else keys[:0]
            pilots = _read_at_indices(
                file,
                _KEY_COUNT.itemsize,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.compute_buckets(keys, n_keys),
            )
            slots_start = (
                _KEY_COUNT.itemsize
                + perfect_hash.bucket_count(n_keys) * perfect_hash.PILOT_DTYPE.itemsize
            )
            slots = _read_at_indices(
                file,
                slots_start,
                _SLOT,
                perfect_hash.compute_slots(keys, pilots, n_keys),
            )
        locations = {"doc_id": keys} | {
            name: slots[name] for name in ("shard", "offset", "n_tokens")
        }
        return pa.record_batch(locations).filter(
            pa.array(slots["fingerprint"] == hash_int64(keys, _FINGERPRINT_SALT))
        )

    def _read_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard, locations in _iter_key_chunks(batches, "shard"):
            keys, offsets, lengths = (
                locations[name].to_numpy() for name in ("doc_id", "offset", "n_tokens")
            )
            with _open_file(self.folder, _shard_name(shard)) as file:
                for rows in slice_by_size(lengths, _TOKENS_PER_READ):
                    yield pa.record_batch(
                        {
                            "doc_id": keys[rows],
                            "start": self._shard_starts[shard] + offsets[rows],
                            "n_tokens": lengths[rows].astype(np.int64),
                            "ids": self._read_payloads(
                                file, offsets[rows], lengths[rows]
                            ),
                        }
                    )

    def _read_payloads(
        self, file: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """Read documents from a shard, coalescing contiguous ranges into a single read."""
        ends = offsets + lengths
        has_gap = offsets[1:] != ends[:-1]
        ranges = zip(
            offsets[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
            strict=True,
        )
        ids = [
            _read_array(file, start * self.id_bytes, self._id_type, end - start)
            for start, end in ranges
        ]
        return binary_array(
            np.concatenate(ids, dtype="<u4"), lengths_to_offsets(lengths)
        )


def write_token_store(
    docs: DataFrame, folder: str, packing: PackingConfig, n_shards: int | None = None
) -> TokenStore:
    """Tokenize each document in full and write a store to ``folder``, which must be new or empty.

    Writes at most ``n_shards`` shards (by default one per shuffle partition) with roughly equal
    document counts. Null or empty text is stored as just the end token. Rows are deduplicated by id
    (see ``deduplicate_by_doc_id``). Rows with a null id are dropped because they cannot be looked up.
    """
    spark = docs.sparkSession
    file_system, path = locate(spark, require_path(folder))
    if file_system.exists(path) and len(file_system.listStatus(path)):
        raise FileExistsError(
            f"a token store needs a new or empty folder, which {folder} is not"
        )
    file_system.mkdirs(path)
    folder = path.toUri().toASCIIString()
    id_type = packing.id_type()

    with scratch_scope():
        texts = deduplicate_by_doc_id(
            docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
        )
        bounds = compute_range_boundaries(texts, n_shards or shuffle_partitions(spark))
        packed = texts.select(
            "doc_id",
            range_partition_index(bounds).alias("shard"),
            packing.packed_text(spark, id_type).alias("ids"),
        )
        shard_tokens = (
            _write_shards_and_index(packed, folder, len(bounds), id_type.itemsize)
            if bounds
            else []
        )
    with _new_file(folder, _MANIFEST) as file:
        file.write(
            json.dumps(
                {"id_bytes": id_type.itemsize, "shard_tokens": shard_tokens}
            ).encode()
        )
    return TokenStore.open(folder)


def _write_shards_and_index(
    packed: DataFrame, folder: str, n_shards: int, id_bytes: int
) -> list[int]:
    """Write the shards and an equal number of index partitions, and return the token count per shard."""
    sorted_docs = packed.repartitionById(n_shards, "shard").sortWithinPartitions(
        "doc_id"
    )
    locations = materialize(
        sorted_docs.mapInArrow(partial(_write_shard, folder, id_bytes), _PLACES)
    )

    def write_index(partition: pa.Table, partition_locations: pa.Table) -> pa.Table:
        _write_index(folder, partition["part"][0].as_py(), partition_locations)
        return partition

    partition_ids = packed.sparkSession.range(n_shards).select(
        F.col("id").cast("int").alias("part")
    )
    cogrouped = partition_ids.groupBy("part").cogroup(
        locations.withColumn("part", _index_partition_id(n_shards)).groupBy("part")
    )
    cogrouped.applyInArrow(write_index, "part int").write.format("noop").mode(
        "append"
    ).save()
    return [
        n_tokens
        for _, n_tokens in sorted(locations.groupBy("shard").sum("n_tokens").collect())
    ]


def _write_shard(
    folder: str, id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's partition as a single shard and yield the location of each document."""
    if (first_batch := next(batches, None)) is None:
        return
    with _new_file(folder, _shard_name(first_batch["shard"][0].as_py())) as file:
        for batch in chain([first_batch], batches):
            data, byte_offsets = byte_view(batch["ids"])
            offsets = (file.tell() + byte_offsets) // id_bytes
            file.write(data)
            spans = {
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets).astype(np.int32),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shard": batch["shard"]} | spans
            )


def _write_index(folder: str, partition_id: int, locations: pa.Table) -> None:
    keys = locations["doc_id"].to_numpy()
    pilots = perfect_hash.find_pilots(keys)
    slot_indices = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, len(keys))], len(keys)
    )
    slots = np.empty(len(keys), _SLOT)
    slots["fingerprint"][slot_indices] = hash_int64(keys, _FINGERPRINT_SALT)
    for name in ("shard", "offset", "n_tokens"):
        slots[name][slot_indices] = locations[name].to_numpy()
    with _new_file(folder, _index_name(partition_id)) as file:
        for section in (np.array([len(keys)], _KEY_COUNT), pilots, slots):
            file.write(section.tobytes())


def _index_partition_id(n_partitions: int) -> Column:
    return (F.shiftrightunsigned(F.xxhash64("doc_id"), 1) % n_partitions).cast("int")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.ids"


def _index_name(partition_id: int) -> str:
    return f"index-{partition_id:06d}.mph"


def _iter_key_chunks(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.Table]]:
    """Split sorted batches into bounded-size chunks with a single ``key`` value, and yield (value, chunk) pairs."""
    for block in iter_blocks(batches, _KEYS_PER_LOOKUP):
        for start, end in pairwise(find_run_boundaries(block, [key]).tolist()):
            yield block[key][start].as_py(), block[start:end]


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for ``folder``, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return fs.FileSystem.from_uri(
        f"s3:{folder[4:]}" if folder.startswith("s3a:") else folder
    )


def _open_file(folder: str, name: str) -> pa.NativeFile:
    file_system, root = _resolve_file_system(folder)
    return file_system.open_input_file(f"{root}/{name}")


@contextmanager
def _new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file and rename it to ``name`` on success, so readers never see a partial write."""
    file_system, root = _resolve_file_system(folder)
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        yield file
    file_system.move(temp_path, f"{root}/{name}")


def _read_array(
    file: pa.NativeFile, start: int, dtype: np.dtype, n_items: int
) -> np.ndarray:
    return np.frombuffer(file.read_at(n_items * dtype.itemsize, start), dtype, n_items)


def _read_at_indices(
    file: pa.NativeFile, start: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Return the items at ``indices`` of the array at byte offset ``start``, using one read that spans them all."""
    first, last = (int(indices.min()), int(indices.max())) if len(indices) else (0, -1)
    return _read_array(file, start + first * dtype.itemsize, dtype, last - first + 1)[
        indices - first
    ]
