"""Store a tokenized corpus as binary shards that support random access to any token without block decoding.

``<folder>/shards`` contains the shard files. The Parquet table ``<folder>/index`` is written last and defines their
order. Documents never span shards. The layout, in little-endian 64-bit words, is: the magic bytes ``TOKDAC01``; the
range partition id and the shard number within that partition; the document and token counts; the first and last
``doc_id``; each document's id; each document's end offset; and the token ids, encoded with
:mod:`~rowgauge.llm.addressable_codes`.

Shards are written with Spark's text writer, which supports any file system and whose commit protocol prevents partial
or duplicate shards after an executor failure. Readers ignore the trailing line feed and ``.txt`` extension it adds.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgauge.llm.addressable_codes import AddressableCodeReader, encode
from rowgauge.llm.batches import slice_batches_by_size
from rowgauge.llm.documents import KEY_COLUMNS, MAX_ID, select_with_key, text_or_empty
from rowgauge.llm.tokenizing import Encoder
from rowgauge.scale.joins import skew_join
from rowgauge.scale.ordering import with_range_partition_id, with_running_total
from rowgauge.scale.scratch import spill
from rowgauge.sources.storage import literal

_MAGIC = b"TOKDAC01"
_HEADER_FORMAT = "<8s6q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_TEXT_BATCH_BYTES = 2**18
_DOCUMENT_BATCH_SIZE = 32


class ShardHeader(NamedTuple):
    """Metadata stored at the start of a shard file."""

    part: int
    number: int
    n_docs: int
    n_tokens: int
    first_doc_id: int
    last_doc_id: int


class Shard:
    """A view of one shard's buffer: ``doc_ids``, token offsets ``starts`` and ``ends``, and the ``code`` reader."""

    def __init__(self, content: bytes | memoryview | np.ndarray) -> None:
        n_docs = _parse_header(content).n_docs
        doc_table = np.frombuffer(content, "<i8", 2 * n_docs, _HEADER_BYTES)
        self.doc_ids, self.ends = doc_table.reshape(2, n_docs)
        self.starts = np.append(0, self.ends[:-1])
        self.code = AddressableCodeReader(content, _HEADER_BYTES + doc_table.nbytes)


@dataclass(frozen=True)
class TokenFiles:
    """Spark reader for a folder written by :func:`write_token_files`."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return one row per shard: ``file_name``, :class:`ShardHeader` fields and ``start`` (global token offset)."""
        return self.spark.read.parquet(literal(f"{self.folder}/index"))

    def documents(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
        return self._read("ids", "array<long>", _to_list_array)

    def checksums(self) -> DataFrame:
        """Like :meth:`documents`, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian uint32."""
        return self._read("ids_crc32", "long", _compute_checksums)

    def take(self, positions: DataFrame) -> DataFrame:
        """Look up the ``doc_id`` and token ``id`` at each distinct global ``position``.

        Only shards containing a requested position are opened, and only the requested tokens are decoded. Positions
        are deduplicated first, so lookups per shard never exceed its token count. Null and out-of-range positions are
        dropped. Other columns are ignored.
        """
        position = F.col("position")
        start = F.col("start")
        end = F.col("start") + F.col("n_tokens")
        # Bucket the range join by the average shard length, so each position is compared with only a few shards.
        bucket_size = F.lit(self.index().agg(F.ceil(F.avg("n_tokens"))).first()[0] or 1)
        bucket, first_bucket, last_bucket = (
            F.call_function("div", offset, bucket_size)
            for offset in (position, start, end - 1)
        )
        shard_buckets = self.index().withColumn(
            "stretch", F.explode(F.sequence(first_bucket, last_bucket))
        )
        requested = (
            positions.select(position.cast("long"))
            .distinct()
            .withColumn("stretch", bucket)
        )
        matched = skew_join(
            requested, shard_buckets, ["stretch"], "inner", skewed=False
        ).filter(position.between(start, end - 1))
        lookups = spill(
            matched.groupBy("file_name", "start").agg(
                F.collect_list(position).alias("positions")
            )
        )

        # The file list is held on the driver, as it is for any file scan.
        file_names = [name for (name,) in lookups.select("file_name").collect()]
        shards = skew_join(
            _read_shard_files(self.spark, self.folder, file_names),
            lookups,
            ["file_name"],
            "inner",
            skewed=False,
        )
        tokens = shards.mapInArrow(_take_tokens, "position long, doc_id long, id long")
        return tokens.withColumn("doc_id", F.nullif("doc_id", F.lit(MAX_ID)))

    def _read(
        self,
        name: str,
        data_type: str,
        summarize: Callable[[np.ndarray, np.ndarray], pa.Array],
    ) -> DataFrame:
        schema = f"file_name string, key_id long, offset long, n_tokens long, {name} {data_type}"
        decoded = _read_shard_files(self.spark, self.folder).mapInArrow(
            partial(_decoded, name, summarize), schema
        )
        joined = skew_join(
            decoded,
            self.index().select("file_name", "start"),
            ["file_name"],
            "inner",
            skewed=False,
        )
        doc_id = F.nullif("key_id", F.lit(MAX_ID))
        start = F.col("start") + F.col("offset")
        return joined.select(
            doc_id.alias("doc_id"), start.alias("start"), "n_tokens", name
        )


class TokenReader:
    """Token file reader for training without Spark. Shards are memory-mapped, so only the requested bytes are read."""

    def __init__(self, folder: str | Path) -> None:
        index = pq.read_table(Path(folder, "index")).sort_by("start")
        self._paths = [
            Path(folder, "shards", name) for name in index["file_name"].to_pylist()
        ]
        self._starts, self._last_ids = (
            index[name].to_numpy() for name in ("start", "last_doc_id")
        )
        self._count = int(index["n_tokens"].to_numpy().sum())

    def __len__(self) -> int:
        return self._count

    def take(self, positions: Iterable[int]) -> np.ndarray:
        """Return the token ids at the given global positions."""
        offsets = np.fromiter(positions, np.int64)
        shard_indices = self._starts.searchsorted(offsets, "right") - 1
        ids = np.zeros(len(offsets), np.uint32)
        for idx in np.unique(shard_indices):
            ids[shard_indices == idx] = self._shard(idx).code.take(
                offsets[shard_indices == idx] - self._starts[idx]
            )
        return ids

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``, or raise KeyError if there is none."""
        if (shard_idx := self._last_ids.searchsorted(doc_id)) < len(self._paths):
            shard = self._shard(shard_idx)
            if shard.doc_ids[doc_idx := shard.doc_ids.searchsorted(doc_id)] == doc_id:
                return shard.code.run(shard.starts[doc_idx], shard.ends[doc_idx])
        raise KeyError(doc_id)

    def _shard(self, shard_idx: int) -> Shard:
        return Shard(np.memmap(self._paths[shard_idx], mode="r"))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | os.PathLike,
    *,
    end_id: int = 0,
    literal_specials: bool = False,
    shard_tokens: int = 2**22,
) -> TokenFiles:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new folder by ascending ``doc_id``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file readable from the driver; see
    :class:`~rowgauge.llm.tokenizing.Encoder` for ``literal_specials``. A shard is flushed at the first document
    boundary at or after ``shard_tokens``, so a very long text just produces a larger shard. The texts are
    range-partitioned in a single shuffle.

    Null or empty text produces only ``end_id``. All rows are written, including duplicates. Rows with the same id are
    ordered by text hash, and null ids sort last. Other columns are ignored. Empty input produces no shards.
    """
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its token cache.
    state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in state.value:
            state.value["encoder"] = Encoder(
                state.value["definition"], literal_specials
            )
        for shard_number, documents in enumerate(
            _pack_shards(
                _encode_documents(batches, state.value["encoder"], end_id), shard_tokens
            )
        ):
            yield pa.record_batch(
                {
                    "content": [
                        _serialize_shard(
                            TaskContext.get().partitionId(), shard_number, documents
                        )
                    ]
                }
            )

    sorted_docs = with_range_partition_id(
        select_with_key(docs, text_or_empty().alias("text")), [], KEY_COLUMNS
    ).sortWithinPartitions(*KEY_COLUMNS)
    shards = sorted_docs.mapInArrow(build_shards, "content binary").select(
        F.col("content").cast("string")
    )
    shards.write.option("maxRecordsPerFile", 1).text(
        f"{folder}/shards", compression="none", lineSep="\n"
    )
    _read_shard_index(docs.sparkSession, folder).write.parquet(f"{folder}/index")
    return TokenFiles(docs.sparkSession, folder)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in slice_batches_by_size(batches, "text", _TEXT_BATCH_BYTES):
        ids, ends = encoder.encode(batch["text"])
        terminated_ids = np.split(
            np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
        )
        yield from zip(batch["key_id"].to_pylist(), terminated_ids)


def _pack_shards(
    documents: Iterable[tuple[int, np.ndarray]], shard_tokens: int
) -> Iterator[list[tuple[int, np.ndarray]]]:
    shard, n_tokens = [], 0
    for doc_id, ids in documents:
        shard.append((doc_id, ids))
        if (n_tokens := n_tokens + len(ids)) >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _serialize_shard(
    partition_id: int, shard_number: int, documents: list[tuple[int, np.ndarray]]
) -> bytes:
    doc_ids, ids = zip(*documents)
    ends = np.cumsum([len(doc_tokens) for doc_tokens in ids])
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        *ShardHeader(
            partition_id, shard_number, len(doc_ids), ends[-1], doc_ids[0], doc_ids[-1]
        ),
    )
    return (
        header
        + np.array([doc_ids, ends], "<i8").tobytes()
        + encode(np.concatenate(ids))
    )


def _parse_header(content: bytes | memoryview | np.ndarray) -> ShardHeader:
    if (
        len(content) < _HEADER_BYTES
        or (fields := struct.unpack_from(_HEADER_FORMAT, content))[0] != _MAGIC
    ):
        raise ValueError("this is no shard of token ids")
    return ShardHeader(*fields[1:])


def _read_shard_files(
    spark: SparkSession, folder: str, file_names: Iterable[str] | None = None
) -> DataFrame:
    paths = (
        [f"{folder}/shards"]
        if file_names is None
        else [f"{folder}/shards/{name}" for name in file_names]
    )
    return (
        spark.read.format("binaryFile")
        .load(list(map(literal, paths)))
        .select("_metadata.file_name", "content")
    )


def _read_shard_index(spark: SparkSession, folder: str) -> DataFrame:
    header_cols = (
        _read_word_at("content", word_idx).alias(name)
        for word_idx, name in enumerate(ShardHeader._fields, 1)
    )
    shards = spill(_read_shard_files(spark, folder).select("file_name", *header_cols))
    with_offsets = with_running_total(shards, [], ["part", "number"], F.col("n_tokens"))
    return with_offsets.select(*shards.columns, F.col("total_before").alias("start"))


def _read_word_at(content: str, word_idx: int) -> Column:
    """Read the signed little-endian 64-bit word at zero-based ``word_idx`` from a binary column."""
    big_endian = F.concat(
        *(F.substring(content, 8 * (word_idx + 1) - byte, 1) for byte in range(8))
    )
    return F.conv(F.hex(big_endian), 16, -10).cast("long")


def _decoded(
    name: str,
    summarize: Callable[[np.ndarray, np.ndarray], pa.Array],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["file_name"], batch["content"]):
            shard = Shard(content.as_py())
            for batch_start in range(0, len(shard.doc_ids), _DOCUMENT_BATCH_SIZE):
                doc_slice = slice(batch_start, batch_start + _DOCUMENT_BATCH_SIZE)
                starts = shard.starts[doc_slice]
                ends = shard.ends[doc_slice]
                summary = summarize(
                    shard.code.run(starts[0], ends[-1]), ends - starts[0]
                )
                doc_metadata = {
                    "key_id": shard.doc_ids[doc_slice],
                    "offset": starts,
                    "n_tokens": ends - starts,
                }
                yield pa.record_batch(
                    {
                        "file_name": pa.repeat(file_name, len(starts)),
                        **doc_metadata,
                        name: summary,
                    }
                )


def _take_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, start, positions in zip(
            batch["content"], batch["start"], batch["positions"]
        ):
            shard = Shard(content.as_py())
            offsets = positions.values.to_numpy() - start.as_py()
            doc_ids = shard.doc_ids[shard.ends.searchsorted(offsets, "right")]
            ids = shard.code.take(offsets)
            yield pa.record_batch(
                {
                    "position": positions.values,
                    "doc_id": doc_ids,
                    "id": ids.astype(np.int64),
                }
            )


def _to_list_array(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, ends), ids.astype(np.int64))


def _compute_checksums(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(map(zlib.crc32, np.split(ids.astype("<u4"), ends[:-1])), pa.int64())
