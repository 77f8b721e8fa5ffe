"""Tests for streaming from a folder with arbitrary or reused file names. All data is synthetic."""

from __future__ import annotations

import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowgauge.cli import main
from rowgauge.sources.csv_files import MalformedCsvError
from rowgauge.sources.storage import Folder
from rowgauge.sources.text_files import IncompleteReadError
from rowgauge.streaming.inbox import Inbox
from rowgauge.streaming.runtime import publish_batches
from rowgauge.streaming.scorecard import scorecard_history
from tests.rows import make_csv, collect_sorted, write_files


def parquet(*values: int, name: str = "n", compression: str = "snappy") -> bytes:
    pq.write_table(
        pa.table({name: pa.array(values, pa.int64())}),
        buffer := io.BytesIO(),
        compression=compression,
    )
    return buffer.getvalue()


@pytest.fixture
def folder(tmp_path):
    write_files(tmp_path / "in1", {"look-alike.parquet": parquet(-1)})
    (tmp_path / "in[1]").mkdir()
    return tmp_path / "in[1]"


@pytest.fixture
def inbox(spark, folder, output):
    return Inbox(spark, str(folder), "n long, m long", output.root)


def run_inbox_stream(inbox, output):
    inbox.feed(
        lambda stream: publish_batches(
            stream, output, lambda batch, commit: commit.append("rows", batch)
        )
    )
    return collect_sorted(output.read("rows").fillna(0), "n")


def test_files_are_deduplicated_by_content_regardless_of_name_or_mtime(
    inbox, folder, output
):
    initial_files = {
        "a.parquet": parquet(1),
        "_late": parquet(2),
        "office=x/b[1].parquet": parquet(3),
        "z": parquet(1),
    }
    write_files(folder, initial_files | {"none.parquet": parquet(), "_SUCCESS": ""})
    assert run_inbox_stream(inbox, output) == [1, 2, 3]

    new_files = {
        "a.parquet": parquet(4, 4),
        "repacked": parquet(2, compression="gzip"),
        "shifted": parquet(3, name="m"),
    }
    write_files(folder, new_files | {"old.parquet": parquet(5)})
    os.utime(folder / "old.parquet", (1, 1))
    assert run_inbox_stream(inbox, output) == [0, 1, 2, 3, 4, 4, 5]
    assert collect_sorted(
        inbox.account().filter("status = 'REPLAY'"), "file_id", "file_name"
    ) == [(5, "z"), (8, "repacked")]
    assert collect_sorted(inbox.account(), "file_id") == list(range(1, 10))
    assert inbox.take_in() == 0


def test_failed_ingestion_commits_nothing_and_is_retried(
    inbox, folder, output, monkeypatch, as_if_large
):
    write_files(folder, {"a.parquet": parquet(1, 2)})
    with monkeypatch.context() as patch, pytest.raises(
        IncompleteReadError, match="a.parquet"
    ):
        patch.setattr(Folder, "still_has", lambda *_: False)
        inbox.take_in()
    assert inbox.account().isEmpty()
    assert run_inbox_stream(inbox, output) == [1, 2]


def test_running_stream_ingests_replaced_file(inbox, folder, output):
    seen = []

    def process_batch(batch, commit):
        seen.extend(collect_sorted(batch, "n"))
        if len(seen) > 1:
            raise RuntimeError("seen enough")
        write_files(folder.parent, {"upload": parquet(2)})
        os.replace(folder.parent / "upload", folder / "a.parquet")

    write_files(folder, {"a.parquet": parquet(1)})
    with pytest.raises(Exception, match="seen enough"):
        inbox.feed(
            lambda stream: publish_batches(
                stream, output, process_batch, every="1 second"
            ),
            "1 second",
        )
    assert seen == [1, 2]


def test_empty_inbox_ingests_nothing_and_invalid_inbox_raises(
    spark, inbox, folder, output
):
    assert inbox.take_in() == 0 and inbox.stream().isStreaming
    write_files(folder, {"a.csv": "n\n1"})
    with pytest.raises(MalformedCsvError, match="takes Parquet"):
        inbox.take_in()
    with pytest.raises(FileNotFoundError):
        Inbox(spark, str(folder / "absent"), "n long", output.root).take_in()


def test_parquet_arriving_while_empty_inbox_is_listed_is_not_read_as_csv(
    spark, inbox, folder, monkeypatch
):
    entries = list(Folder(spark, write_files(folder, {"a": parquet(1)})).walk())
    listings = iter([[], entries, entries])
    monkeypatch.setattr(Folder, "walk", lambda _: next(listings))
    with pytest.raises(IncompleteReadError, match="while it was listed"):
        inbox.take_in()


def test_running_scorecard_handles_reused_csv_file_names(folder, output):
    def make_export(*companies):
        return make_csv(*({"company_name": name} for name in companies))

    monday_files = {"deals.csv": make_export("Acme", "Mon")}
    tuesday_files = {
        "_late.csv": make_export("Late"),
        "copy.csv": make_export("Acme", "Mon"),
        "deals.csv": make_export("Tue", "Acme"),
    }
    for files in (monday_files, tuesday_files):
        main(["watch", "running-scorecard", write_files(folder, files), output.root])
    history = collect_sorted(
        scorecard_history(output), "file_id", "total_records", "uniqueness"
    )
    assert history == [(1, 2, 100.0), (2, 3, 100.0), (4, 5, 60.0)]
