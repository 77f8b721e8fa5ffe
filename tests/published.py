"""Helpers for reading published output directories using only the Python standard library."""

from __future__ import annotations

import csv
import io
import json
from pathlib import Path


def read_csv_dir(directory: str | Path) -> list[dict[str, str]]:
    """Read the records from all CSV files in a directory, using each file's own header."""
    texts = (
        path.read_bytes().decode() for path in sorted(Path(directory).glob("*.csv"))
    )
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def read_json_dir(directory: str | Path) -> list[dict]:
    """Read the records from all JSON Lines files in a directory."""
    return [
        json.loads(line)
        for path in sorted(Path(directory).glob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
