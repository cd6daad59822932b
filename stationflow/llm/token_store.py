"""Store token ids in raw binary shards, with a minimal perfect hash index on document id.

A store is a directory with the following layout. All numbers are little-endian.

    shard-N.bin     token ids only: 2 bytes each if all ids fit, otherwise 4
    index-N.bin     a key count (8 bytes), the pilots (4 bytes each), then one `SLOT_DTYPE` per key
    catalog/        Parquet: `doc_id`, `shard`, `offset` and `n_tokens` of every record
    manifest.json   the token id dtype and the number of index files; written last

Concatenating the shards in order of N gives the training stream. A document lookup takes three
small reads from one index file and one read from a shard, regardless of store size.

Executors write to temporary files and then rename them. File contents depend only on the input, so
task retries are idempotent.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    input_file_block_start,
    input_file_name,
    min_by,
    monotonically_increasing_id,
    xxhash64,
)

from stationflow.llm import perfect_hash
from stationflow.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    slice_by_text_size,
    to_binary_array,
    split_by_weight,
)
from stationflow.llm.corpus import share_count, sanitize_text
from stationflow.llm.encoding import LOOKUP_BYTES, Encoder
from stationflow.sources import filesystem

# `offset` is a record's token offset within its shard; `start` is its offset in the whole store.
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
        ("offset", "<u8"),
        ("start", "<u8"),
    ]
)
_COUNT, _PILOT = np.dtype("<u8"), np.dtype("<i4")

_CATALOG_SCHEMA = "doc_id bigint, shard bigint, n_tokens bigint, offset bigint"
_TOKENS_PER_BATCH = 2**20


def write_token_store(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    shard_text_bytes: int = 32 * 2**20,
    keys_per_index: int = 2**16,
) -> TokenStore:
    """Tokenize every text, append `eos_id`, and write a new store sorted by `order_by`.

    `output_dir` must not exist and must be accessible to executors through PyArrow (for example a
    shared mount, HDFS or S3). Each shard holds the token ids of about `shard_text_bytes` of text.

    Every row becomes a record, so intentional duplicates are preserved; the index points to the
    first occurrence. Ties in `order_by` are broken by id, then by a hash of the text. Rows with a
    null id are written first among their ties but are not indexed. A null or empty text is stored
    as just `eos_id`. Other columns are ignored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    if not 0 <= eos_id < 2**32:
        raise ValueError("the end id must fit in 32 bits")
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    encoder = Encoder(tokenizer_path)
    sort_keys = [f"key_{i}" for i in range(len(order_by))]
    df = documents.select(*order_by, col("doc_id").cast("bigint"), sanitize_text())
    df = df.toDF(*sort_keys, "doc_id", "text")
    store = TokenStore(
        filesystem.qualify_path(spark, output_dir),
        id_type="<u2" if max(eos_id, encoder.greatest_id()) < 2**16 else "<u4",
        index_files=df.count() // keys_per_index + 1,
    )
    filesystem.create_dir(spark, store.folder)

    # The last key only distinguishes identical rows, so that many duplicates can span shards.
    tiebreakers = {"digest": xxhash64("text"), "row": monotonically_increasing_id()}
    sort_keys += ["doc_id", *tiebreakers]
    shards = df.withColumns(tiebreakers).repartitionByRange(
        share_count(df, shard_text_bytes), *sort_keys
    )
    _write_shards(store, shards.sortWithinPartitions(*sort_keys), encoder, eos_id)
    _write_index(store, store.records(spark))
    manifest = json.dumps({"id_type": store.id_type, "index_files": store.index_files})
    filesystem.write_text(spark, f"{store.folder}/manifest.json", manifest)
    return store


def stored_order() -> list[Column]:
    """Return sort keys for `write_token_store` that preserve a sorted table's on-disk row order."""
    file_name = input_file_name()
    return [
        F.length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]


@dataclass(frozen=True)
class TokenStore:
    """Token store reader for point lookups (`store[doc_id]`, no Spark needed) and bulk reads."""

    folder: str
    id_type: str
    index_files: int

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        fs, path = filesystem.resolve_arrow_path(f"{folder}/manifest.json")
        with fs.open_input_stream(path) as stream:
            return cls(str(folder), **json.loads(stream.read()))

    def __getitem__(self, doc_id: int) -> np.ndarray:
        hashes = splitmix64(np.array([doc_id], np.int64))
        with self._open("index", self._index_file(hashes)[0]) as file:
            n_keys = int(_read_array(file, _COUNT, 0, 1)[0])
            if not n_keys:
                raise KeyError(doc_id)
            bucket = perfect_hash.assign_buckets(hashes, n_keys)[0]
            pilot = _read_array(file, _PILOT, bucket, 1, _COUNT.itemsize)
            slot_index = perfect_hash.assign_slots(hashes, pilot, n_keys)[0]
            slot = _read_array(file, SLOT_DTYPE, slot_index, 1, _slots_offset(n_keys))[
                0
            ]
        if slot["fingerprint"] != hashes[0]:
            raise KeyError(doc_id)
        with self._open("shard", slot["shard"]) as file:
            return _read_array(
                file, np.dtype(self.id_type), slot["offset"], slot["n_tokens"]
            )

    def records(self, spark: SparkSession) -> DataFrame:
        """Return the catalog with each record's global token offset added as `start`."""
        catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(f"{self.folder}/catalog")
        shard_sizes = catalog.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
        joined = catalog.join(
            shard_sizes.select("shard", shard_start.alias("before")), "shard"
        )
        return joined.select(
            *catalog.columns, (col("before") + col("offset")).alias("start")
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct `doc_id` in `keys`, skipping ids that are not in the store.

        Returns `doc_id`, `start`, `n_tokens` and `ids` (packed little-endian 32-bit integers).
        """
        doc_ids = keys.select(col("doc_id").cast("bigint")).dropna().distinct()
        by_file = self._with_index_file(doc_ids).groupBy("file")
        locations = by_file.applyInArrow(
            lambda group: self._find(group), f"{_CATALOG_SCHEMA}, start bigint"
        )
        partition_key = floor(col("start") / _TOKENS_PER_BATCH)
        n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sorted_locations = locations.repartition(
            n_partitions, partition_key
        ).sortWithinPartitions("start")
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return sorted_locations.mapInArrow(self._read_records, schema)

    def _index_file(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self.index_files).astype(np.int64)

    def _with_index_file(self, df: DataFrame) -> DataFrame:
        def add_file_column(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                file_ids = self._index_file(splitmix64(batch["doc_id"].to_numpy()))
                yield batch.append_column("file", pa.array(file_ids))

        return df.mapInArrow(
            add_file_column, df.withColumn("file", col("doc_id")).schema
        )

    def _find(self, keys: pa.Table) -> pa.Table:
        """Look up the slots for keys that map to the same index file.

        An unknown key hashes to another key's slot and is dropped by the fingerprint check.
        """
        with self._open("index", keys["file"][0].as_py()) as file:
            n_keys = int(_read_array(file, _COUNT, 0, 1)[0])
            pilots = _read_array(
                file, _PILOT, 0, perfect_hash.bucket_count(n_keys), _COUNT.itemsize
            )
            slots = _read_array(file, SLOT_DTYPE, 0, n_keys, _slots_offset(n_keys))
        doc_ids = keys["doc_id"].to_numpy() if n_keys else np.empty(0, np.int64)
        hashes = splitmix64(doc_ids)
        key_pilots = pilots[perfect_hash.assign_buckets(hashes, n_keys)]
        slots = slots[perfect_hash.assign_slots(hashes, key_pilots, n_keys)]
        fields = {name: slots[name].astype(np.int64) for name in SLOT_DTYPE.names[1:]}
        return pa.table({"doc_id": doc_ids, **fields}).filter(
            slots["fingerprint"] == hashes
        )

    def _read_records(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Read the records at the given locations, coalescing contiguous ones into one read."""
        for batch in batches:
            for chunk in split_by_weight(
                batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
            ):
                rows, parts = batch[chunk], []
                shards = rows["shard"].to_numpy()
                offsets = rows["offset"].to_numpy()
                bounds = lengths_to_offsets(rows["n_tokens"].to_numpy())
                has_gap = (np.diff(shards) != 0) | (np.diff(offsets - bounds[:-1]) != 0)
                run_starts = [0, *np.flatnonzero(has_gap) + 1]
                for start, end in zip(run_starts, [*run_starts[1:], len(rows)]):
                    with self._open("shard", shards[start]) as file:
                        length = bounds[end] - bounds[start]
                        parts.append(
                            _read_array(
                                file, np.dtype(self.id_type), offsets[start], length
                            )
                        )
                token_ids = to_binary_array(np.concatenate(parts).astype("<u4"), bounds)
                yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", token_ids
                )

    def _path(self, kind: str, file_id: int) -> tuple[FileSystem, str]:
        return filesystem.resolve_arrow_path(f"{self.folder}/{kind}-{file_id:07d}.bin")

    def _open(self, kind: str, file_id: int) -> pa.NativeFile:
        fs, path = self._path(kind, file_id)
        return fs.open_input_file(path)

    @contextmanager
    def _create(self, kind: str, file_id: int) -> Iterator[pa.NativeFile]:
        fs, path = self._path(kind, file_id)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as file:
            yield file
        fs.move(temp_path, path)


def _write_shards(
    store: TokenStore, df: DataFrame, encoder: Encoder, eos_id: int
) -> None:
    """Write each partition of `df` as a shard, along with a catalog of all records."""
    broadcast_encoder = df.sparkSession.sparkContext.broadcast(encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with store._create("shard", shard) as file:
            for batch in slice_by_text_size(batches, LOOKUP_BYTES):
                token_ids, bounds = broadcast_encoder.value.encode(batch["text"])
                file.write(
                    np.insert(
                        token_ids.astype(store.id_type), bounds[1:], eos_id
                    ).tobytes()
                )
                lengths = np.diff(bounds) + 1
                offsets = tokens_written + lengths_to_offsets(lengths)
                tokens_written = offsets[-1]
                columns = [
                    batch["doc_id"],
                    np.full(len(batch), shard),
                    lengths,
                    offsets[:-1],
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "n_tokens", "offset"]
                )

    catalog = df.select("doc_id", "text").mapInArrow(write_shard, _CATALOG_SCHEMA)
    catalog.write.parquet(f"{store.folder}/catalog")


def _write_index(store: TokenStore, records: DataFrame) -> None:
    """Write all index files, including those with no keys."""
    fields = SLOT_DTYPE.names[1:]
    first_records = records.dropna(subset="doc_id").groupBy("doc_id")
    first_records = first_records.agg(
        *(min_by(name, "start").alias(name) for name in fields)
    )

    def write_index_file(files: pa.Table, entries: pa.Table) -> pa.Table:
        hashes = splitmix64(entries["doc_id"].to_numpy())
        n_keys = len(entries)
        pilots = perfect_hash.find_pilots(hashes)
        key_pilots = pilots[perfect_hash.assign_buckets(hashes, n_keys)]
        slot_indices = perfect_hash.assign_slots(hashes, key_pilots, n_keys)
        slots = np.zeros(n_keys, SLOT_DTYPE)
        slots["fingerprint"][slot_indices] = hashes
        for name in fields:
            slots[name][slot_indices] = entries[name].to_numpy()
        with store._create("index", files["file"][0].as_py()) as file:
            for section in (np.array([n_keys], _COUNT), pilots.astype(_PILOT), slots):
                file.write(section.tobytes())
        return files

    files = records.sparkSession.range(store.index_files).toDF("file").groupBy("file")
    cogrouped = files.cogroup(store._with_index_file(first_records).groupBy("file"))
    cogrouped.applyInArrow(write_index_file, "file bigint").write.format("noop").mode(
        "append"
    ).save()


def _slots_offset(n_keys: int) -> int:
    return _COUNT.itemsize + _PILOT.itemsize * perfect_hash.bucket_count(n_keys)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, n: int, byte_offset: int = 0
) -> np.ndarray:
    """Read `n` items from index `start` of an array stored at `byte_offset` in the file."""
    data = file.read_at(
        int(n) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(data, dtype)
