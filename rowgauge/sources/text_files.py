"""Read every line of every file under a path, regardless of file name.

By default, Spark treats a path as a glob pattern, so ``deals[1].csv`` opens ``deals1.csv``. It also silently
skips subdirectories, empty files and names starting with "_" or ".". This module lists the files first,
opens those that Spark would hide through an alias, and validates the scan against the listing.
"""

from __future__ import annotations

import codecs
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgauge.functions.fields import rows_digest
from rowgauge.scale.joins import skew_join, union_all
from rowgauge.scale.scratch import materialize, spill
from rowgauge.sources.listing import (
    list_files,
    mount,
    find_unreachable_files,
    warn_skipped_files,
)
from rowgauge.sources.storage import PLAIN_LOCAL_FILES, Folder, StoredFile, literal

_COMPRESSED = re.compile(r"\.(?:gz|bz2|deflate|lz4|snappy|zst)\Z")

_FILES_SCHEMA = "file_id long, file_name string, file string, size long, modified long, opened_as string"


class IncompleteReadError(OSError):
    """A file's scan did not match its listing, most likely because it was still being written."""


def in_name_order(names: Sequence[str]) -> Iterable[int]:
    """Assign zero-based sequential IDs to already sorted names."""
    return range(len(names))


class TextFiles:
    """A file, or all files under a directory recursively, read once with multiple tasks per file.

    ``assign_ids`` maps the sorted names to IDs. A name is the file's path relative to the directory. Only the listing
    is held on the driver, as with any Spark scan. ``only`` restricts the read to the given files from an earlier
    listing.

    Attributes:
        files: One row per file, including empty ones: ``file_id``, ``file_name``, its URI as ``file``, and ``size``.
        lines: One row per line: ``file_id``, one-based ``line_no``, the ``offset`` of its split and the ``value``.
        ids: Mapping from file name to ``file_id``.
        skipped: Non-data files, such as ``_SUCCESS`` or a partial upload. Non-empty ones are reported in
            a warning. A file requested directly by path is never skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        assign_ids: Callable[[Sequence[str]], Iterable[int]] = in_name_order,
        *,
        only: Iterable[StoredFile] | None = None,
    ) -> None:
        folder = Folder(spark, path)
        listed, self.skipped = (
            list_files(folder) if only is None else (sorted(only), [])
        )
        warn_skipped_files(folder, self.skipped)
        names = [file.name for file in listed]
        self.ids = dict(zip(names, assign_ids(names), strict=True))
        scanner = _FileScanner(
            spark,
            path,
            listed,
            find_unreachable_files(path, listed) if only is None else listed,
        )
        lines_df = spill(union_all(map(_with_file_metadata, scanner.scans())))

        # Lines are consecutive within a split, so only the per-split line counts need to be sorted.
        split_aggs = F.count("*").alias("lines"), F.max("serial").alias("last")
        splits_df = _with_decoded_path(
            lines_df.groupBy("scanned", "offset", "state").agg(*split_aggs)
        )
        file_rows = [
            (self.ids[file.name], *file, scanner.path_of(file)) for file in listed
        ]
        files_df = spill(
            spark.createDataFrame(file_rows, _FILES_SCHEMA).coalesce(
                len(listed) // 100_000 + 1
            )
        )
        shift = F.sum("lines").over(
            Window.partitionBy("opened_as").orderBy("offset")
        ) - F.col("last")
        file_splits_df = materialize(
            files_df.join(splits_df, "opened_as", "left").withColumn("shift", shift)
        )
        _require_complete(file_splits_df, folder)

        shifts_df = file_splits_df.select(
            "scanned", "offset", "file_id", "lines", "shift"
        )
        joined_df = skew_join(
            lines_df, shifts_df, ["scanned", "offset"], "inner", row_count="lines"
        )
        self.files = files_df.select("file_id", "file_name", "file", "size")
        self.lines = joined_df.select(
            "file_id",
            (F.col("serial") + F.col("shift")).alias("line_no"),
            "offset",
            "value",
        )

    def with_digests(self) -> DataFrame:
        """Return :attr:`files` with a ``digest`` column that is equal for byte-identical files.

        Each task hashes its own lines, so no file has to go through a single task. The digest includes the file size
        because the lines alone do not reveal a byte-order mark or a missing trailing newline.
        """
        digests_df = self.lines.groupBy("file_id").agg(
            rows_digest("line_no", "value").alias("digest")
        )
        return self.files.join(digests_df, "file_id", "left").withColumn(
            "digest", F.concat_ws("-", "size", "digest")
        )


class _FileScanner:
    """Builds the scans that cover the listed files: one for the ``mounted`` files and one for the path itself."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        listed: Sequence[StoredFile],
        mounted: Sequence[StoredFile],
    ) -> None:
        self._spark = spark
        self._pattern = literal(path)
        alias_prefix = uuid.uuid4().hex
        self._aliases = {
            file: f"/{alias_prefix}-{index}{''.join(_COMPRESSED.findall(file.name))}"
            for index, file in enumerate(mounted)
        }
        self._has_others = len(listed) > len(self._aliases)

    def path_of(self, file: StoredFile) -> str:
        """Return the URL-decoded path that the scan reports for the file, without scheme or host."""
        return self._aliases.get(file) or unquote(urlsplit(file.uri).path)

    def scans(self) -> Iterator[DataFrame]:
        """Yield a DataFrame of lines for the path, and another for the mounted files if there are any."""
        yield self._text([self._pattern] if self._has_others else [], PLAIN_LOCAL_FILES)
        if self._aliases:
            root, options = mount(self._aliases)
            yield self._text(
                [root + alias for alias in self._aliases.values()], options
            )

    def _text(self, paths: list[str], options: dict[str, str]) -> DataFrame:
        return self._spark.read.options(**options).text(
            paths, lineSep="\n", recursiveFileLookup=True
        )


def _with_file_metadata(scan: DataFrame) -> DataFrame:
    modified = F.unix_millis("_metadata.file_modification_time")
    return scan.select(
        "value",
        F.monotonically_increasing_id().alias("serial"),
        F.col("_metadata.file_path").alias("scanned"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.struct(
            F.col("_metadata.file_size").alias("size"), modified.alias("modified")
        ).alias("state"),
    )


def _with_decoded_path(splits_df: DataFrame) -> DataFrame:
    encoded_path = F.regexp_replace("scanned", r"\A[^/]*(?://[^/]*)?", "")
    # A plus sign is literal in a path, but url_decode uses form encoding and would turn it into a space.
    return splits_df.withColumn(
        "opened_as", F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    )


def _require_complete(file_splits_df: DataFrame, folder: Folder) -> None:
    """Raise unless each file was scanned with its listed size and modification time, or has no lines."""
    matches_listing = F.coalesce(
        F.col("state") == F.struct("size", "modified"), F.col("size") == 0
    )
    for row in sorted(
        set(
            file_splits_df.filter(~matches_listing)
            .select("file_name", "file", "size", "modified")
            .collect()
        )
    ):
        file = StoredFile(*row)
        may_have_no_lines = file.size == len(codecs.BOM_UTF8) or _COMPRESSED.search(
            file.name
        )
        if not (may_have_no_lines and folder.still_has(file)):
            raise IncompleteReadError(
                f"{file.uri} was not read as it was listed; is it still being written?"
            )
