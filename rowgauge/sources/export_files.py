"""Ingest a CSV file or a directory of CSV files as :class:`Exports`."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowgauge.sources.dialects import DEFAULT_DIALECTS, Dialects
from rowgauge.sources.exports import Exports
from rowgauge.sources.text_files import TextFiles

_NON_ID_PATTERN = re.compile(r".*/|\.csv.*|[^0-9]", re.DOTALL)


class ExportFiles(Exports):
    """Exports read from a file or directory. A file's name is its relative path and determines its order.

    File IDs come from the digits in the name: "deals-2026-04-09.csv" gets 20260409. Names without a unique number
    get negative IDs in alphabetical order, so they sort before all numbered files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dialects: Dialects = DEFAULT_DIALECTS,
    ) -> None:
        self._source = TextFiles(spark, path, _ids_from_digits)
        super().__init__(dialects.records(self._source.lines), schema)

    @property
    def files(self) -> DataFrame:
        return self._source.files.select("file_id", "file_name")

    def with_digests(self) -> DataFrame:
        return self._source.with_digests().select("file_id", "file_name", "digest")


def _ids_from_digits(names: Sequence[str]) -> list[int]:
    candidate_ids = [int(_NON_ID_PATTERN.sub("", name) or -1) for name in names]
    valid_ids = {
        file_id
        for file_id, occurrences in Counter(candidate_ids).items()
        if occurrences == 1 and 0 <= file_id < 2**63
    }
    fallback_ids = count(len(valid_ids) - len(names))
    return [
        file_id if file_id in valid_ids else next(fallback_ids)
        for file_id in candidate_ids
    ]
