"""Token ids in raw binary shards, with a minimal perfect hash index for lookups by document key.

All numbers are little-endian::

    shards/<name>.bin   raw token ids, 16-bit if the vocabulary fits and 32-bit otherwise, in ascending doc_id order
    index/<name>.mph    the number of bitmaps, their sizes and their words, as 64-bit integers; then one entry per slot
    keys.parquet        the stored document keys, since a perfect hash function cannot enumerate its keys
    manifest.json       the id dtype, the ordered shard list, and the index partitions

A key's index partition is ``crc32(key as text) mod num_partitions``. Its index entry holds a fingerprint, used to
reject keys that are not stored, and the shard, offset and length of its token ids.

Executors write the files. Each task attempt uses unique file names, and the manifest, written last, lists only the
files of attempts that Spark accepted. An executor failure can leave orphaned files, but cannot corrupt the store.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr
from tokenizers import Tokenizer

from planchet.llm.batches import (
    MAX_BATCH_BYTES,
    to_binary_array,
    split_ranges_by_size,
    select_id_and_text,
    lengths_to_offsets,
    releases_memory,
    run_start_mask,
    splitmix64,
    rebatch_by_text_size,
)
from planchet.llm.perfect_hash import PerfectHash
from planchet.llm.tokenizing import DocumentEncoder, broadcast_tokenizer
from planchet.sources.folders import HadoopFolder
from planchet.sources.scratch import materialize
from planchet.sources.task_files import create_file, read_file

_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<u4"), ("n_tokens", "<u4")]
)
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"

# The low bits of a shard number hold its sequence number within the task, and the high bits hold the partition id.
# Shard numbers are therefore ordered by doc_id.
_SHARD_BITS = 24

_TOKENS_PER_READ = 1 << 20
_TOKENS_PER_TASK = 1 << 24


def write_token_store(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    location: str,
    shard_tokens: int = 1 << 27,
    index_keys: int = 1 << 20,
) -> TokenStore:
    """Tokenize each document, append ``end_id``, and write the token ids to a new store at ``location``.

    A shard is closed once it reaches ``shard_tokens``, and an index partition holds about ``index_keys`` documents.
    The text is shuffled once, to range-partition it by ``doc_id``. Only one row per file is collected to the driver.

    Null or empty text is encoded as just ``end_id``. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the text that sorts first. Other columns are ignored, and empty input produces
    an empty store.
    """
    if not 0 < shard_tokens <= 1 << 30:
        raise ValueError("shard_tokens must lie between 1 and 2**30")
    spark = docs.sparkSession
    folder = HadoopFolder(spark, location)
    location = folder.location
    definition = broadcast_tokenizer(spark, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    keyed_df = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    sorted_df = keyed_df.repartitionByRange(
        _num_write_tasks(keyed_df), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    write_shards = partial(
        _write_shards, definition, end_id, location, id_type, shard_tokens
    )
    doc_locations = materialize(
        sorted_df.mapInArrow(write_shards, f"{_LOCATION_SCHEMA}, file string"),
        folder / "keys.parquet",
    )

    shard_stats = sorted(
        doc_locations.groupBy("shard", "file")
        .agg(F.sum("n_tokens"), F.count("*"))
        .collect()
    )
    shard_numbers, shard_files, token_counts, doc_counts = (
        map(list, zip(*shard_stats)) if shard_stats else ([], [], [], [])
    )
    num_parts = sum(doc_counts) // index_keys + 1
    by_part = (
        doc_locations.drop("file")
        .withColumn("part", _index_partition_id(num_parts))
        .groupBy("part")
    )
    file_by_part = dict(
        by_part.applyInArrow(
            lambda table: _write_index(location, table), "part long, file string"
        ).collect()
    )

    index_files = [file_by_part.get(part) for part in range(num_parts)]
    manifest = Manifest(
        id_type,
        shard_numbers,
        shard_files,
        lengths_to_offsets(np.array(token_counts, np.int64)).tolist(),
        index_files,
    )
    folder.publish_text("manifest.json", json.dumps(asdict(manifest)))
    return TokenStore(location, manifest)


@dataclass(frozen=True)
class Manifest:
    """A store's file listing. ``shard_starts`` holds each shard's global token offset, then the total token count."""

    id_type: str
    shard_numbers: list[int]
    shard_files: list[str]
    shard_starts: list[int]
    index_files: list[str | None]


class TokenStore:
    """Token store reader, for bulk reads with Spark or point lookups from any process, such as a training loader."""

    def __init__(self, location: str, manifest: Manifest | None = None):
        self.location = location
        self.manifest = manifest or Manifest(
            **json.loads(read_file(f"{location}/manifest.json"))
        )
        self._open_parts: dict[int, tuple[PerfectHash, np.ndarray]] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Costs one probe and one read once its index partition is cached."""
        _, entries = self._probe(
            zlib.crc32(b"%d" % doc_id) % len(self.manifest.index_files),
            np.array([doc_id]),
        )
        return (
            self._read_ids(*entries[["shard", "offset", "n_tokens"]][0].tolist())
            if len(entries)
            else None
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents, with the same schema as :meth:`fetch`."""
        return self.fetch(
            spark.read.schema("doc_id long").parquet(f"{self.location}/keys.parquet")
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each row of ``keys`` whose ``doc_id`` is stored.

        ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit integers.
        """
        reader = TokenStore(self.location, self.manifest)
        lookup_keys = keys.select(col("doc_id").cast("long")).dropna()
        num_parts = len(self.manifest.index_files)
        lookup_keys = (
            lookup_keys.withColumn("part", _index_partition_id(num_parts))
            .hint("rebalance", "part")
            .sortWithinPartitions("part")
        )
        doc_locations = lookup_keys.mapInArrow(reader._locate, _LOCATION_SCHEMA)

        # These narrow rows expand to much more data when loaded, so scale the task count with the size of the store.
        parallelism = keys.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(parallelism, self.manifest.shard_starts[-1] // _TOKENS_PER_TASK)
        doc_locations = doc_locations.repartition(
            num_tasks, "shard", expr(f"offset div {_TOKENS_PER_READ}")
        )
        output_schema = "doc_id long, start long, n_tokens long, ids binary"
        return doc_locations.sortWithinPartitions("shard", "offset").mapInArrow(
            reader._load, output_schema
        )

    def _probe(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys found in an index partition, and their index entries."""
        if self.manifest.index_files[part] is None:
            return keys[:0], np.empty(0, _INDEX_ENTRY_DTYPE)
        if part not in self._open_parts:
            self._open_parts[part] = _parse_index(
                read_file(f"{self.location}/{self.manifest.index_files[part]}")
            )
        perfect_hash, entries = self._open_parts[part]
        # A miss (slot -1) indexes the last entry, which belongs to another key and so fails the fingerprint check.
        entries = entries[perfect_hash.slots(keys)]
        is_stored = entries["fingerprint"] == splitmix64(keys)
        return keys[is_stored], entries[is_stored]

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        id_type = np.dtype(self.manifest.id_type)
        file_name = self.manifest.shard_files[
            bisect_left(self.manifest.shard_numbers, shard)
        ]
        data = read_file(
            f"{self.location}/{file_name}",
            offset * id_type.itemsize,
            count * id_type.itemsize,
        )
        return np.frombuffer(data, id_type, count)

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            parts = batch["part"].to_numpy()
            for part in np.unique(parts).tolist():
                if part not in self._open_parts:
                    self._open_parts.clear()
                keys, entries = self._probe(part, doc_ids[parts == part])
                fields = {
                    name: entries[name].astype(np.int64)
                    for name in ("shard", "offset", "n_tokens")
                }
                yield pa.record_batch({"doc_id": keys} | fields)

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_numbers = np.array(self.manifest.shard_numbers)
        shard_starts = np.array(self.manifest.shard_starts)
        for batch in batches:
            for start, end in split_ranges_by_size(
                lengths_to_offsets(batch["n_tokens"].to_numpy()), _TOKENS_PER_READ
            ):
                doc_ids, shards, offsets, counts = (
                    column.to_numpy() for column in batch[start:end].columns
                )
                # Coalesce documents that are contiguous in a shard into a single read.
                output_offsets = lengths_to_offsets(counts)
                run_starts = np.flatnonzero(
                    run_start_mask(shards, offsets - output_offsets[:-1])
                )
                reads = zip(
                    shards[run_starts].tolist(),
                    offsets[run_starts].tolist(),
                    np.add.reduceat(counts, run_starts).tolist(),
                )
                ids = np.concatenate(
                    [self._read_ids(*read) for read in reads], dtype="<u4"
                )
                global_offsets = (
                    shard_starts[np.searchsorted(shard_numbers, shards)] + offsets
                )
                columns = {
                    "doc_id": doc_ids,
                    "start": global_offsets,
                    "n_tokens": counts,
                    "ids": to_binary_array(ids, output_offsets),
                }
                yield pa.record_batch(columns)


def _num_write_tasks(docs: DataFrame) -> int:
    """Return the input partition count, or the default parallelism if that is higher.

    This keeps shards as large as the input splits, with one word cache shared across each task.
    """
    return max(
        docs.sparkSession.sparkContext.defaultParallelism, docs.rdd.getNumPartitions()
    )


def _index_partition_id(num_parts: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_parts


@releases_memory
def _write_shards(
    definition: Broadcast,
    end_id: int,
    location: str,
    id_type: str,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    text_batches = rebatch_by_text_size(
        _deduplicate_sorted_keys(batches), min(shard_tokens, MAX_BATCH_BYTES)
    )
    encoder = None
    for shard, first_batch in enumerate(
        text_batches, TaskContext.get().partitionId() << _SHARD_BITS
    ):
        encoder = encoder or DocumentEncoder(definition.value, end_id)
        file_name = f"shards/{shard:014x}-{uuid.uuid4().hex[:12]}.bin"
        tokens_written = 0
        with create_file(f"{location}/{file_name}") as stream:
            for batch in chain([first_batch], text_batches):
                ids, offsets = encoder(batch["text"])
                stream.write(ids.astype(id_type))
                doc_locations = {
                    "shard": np.full(len(batch), shard),
                    "offset": tokens_written + offsets[:-1],
                }
                doc_locations |= {
                    "n_tokens": np.diff(offsets),
                    "file": pa.repeat(file_name, len(batch)),
                }
                yield pa.record_batch({"doc_id": batch["doc_id"]} | doc_locations)
                tokens_written += len(ids)
                if tokens_written >= shard_tokens:
                    break


def _deduplicate_sorted_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous_key = None
    for batch in filter(len, batches):
        keys = batch["doc_id"].to_numpy()
        is_first = run_start_mask(keys)
        is_first[0], previous_key = keys[0] != previous_key, keys[-1]
        yield batch if is_first.all() else batch.filter(is_first)


def _write_index(location: str, doc_locations: pa.Table) -> pa.Table:
    keys = doc_locations["doc_id"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    slots = perfect_hash.slots(keys)
    entries = np.empty(len(keys), _INDEX_ENTRY_DTYPE)
    entries["fingerprint"][slots] = splitmix64(keys)
    for field in ("shard", "offset", "n_tokens"):
        entries[field][slots] = doc_locations[field].to_numpy()

    part = doc_locations["part"][0].as_py()
    file_name = f"index/{part:06d}-{uuid.uuid4().hex[:12]}.mph"
    with create_file(f"{location}/{file_name}") as stream:
        for section in (
            np.array([len(perfect_hash.sizes)], "<i8"),
            perfect_hash.sizes,
            perfect_hash.words,
            entries,
        ):
            stream.write(section.tobytes())
    return pa.table({"part": [part], "file": [file_name]})


def _parse_index(data: bytes) -> tuple[PerfectHash, np.ndarray]:
    sizes = np.frombuffer(data, "<i8", int.from_bytes(data[:8], "little"), 8)
    words = np.frombuffer(data, "<u8", sizes.sum(), 8 + sizes.nbytes)
    return PerfectHash(sizes, words), np.frombuffer(
        data, _INDEX_ENTRY_DTYPE, offset=8 + sizes.nbytes + words.nbytes
    )
