"""List the data files under a path and expose those that Spark would otherwise skip.

Spark ignores names that start with "_" or ".". These files are mounted under visible aliases in a Hadoop ViewFs,
which is configured only through the reader's options. Nothing is copied or renamed, and the files are split as usual.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Mapping

from rowgauge.sources.storage import PLAIN_LOCAL_FILES, Folder, StoredFile, literal

# Placeholder for a null value in a Hive-style partition directory (column=value).
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Matches metadata files left by writers and file browsers, and incomplete output or uploads.
_NON_DATA_PATTERN = re.compile(
    r"(?:\A|/)(?:(?:_SUCCESS|\.DS_Store)\Z|(?:_temporary|_spark_metadata|\.spark-staging-[^/]*)/)|\._COPYING_\Z"
)
_HIDDEN_PATTERN = re.compile(r"(?:\A|/)(?:\.|_(?![^/]*=[^/]*/))|\._COPYING_(?:/|\Z)")

_log = logging.getLogger(__name__)


def list_files(root: Folder) -> tuple[list[StoredFile], list[StoredFile]]:
    """Return the data files and skipped files, sorted by name. If ``root`` is a file, it is always treated as data."""
    if not root.exists():
        raise FileNotFoundError(f"{root.location()} does not exist")
    data_files = []
    skipped_files = []
    is_folder = root.is_folder()
    for file in sorted(root.walk()):
        (
            skipped_files
            if is_folder and _NON_DATA_PATTERN.search(file.name)
            else data_files
        ).append(file)
    return data_files, skipped_files


def warn_skipped_files(root: Folder, skipped_files: Iterable[StoredFile]) -> None:
    """Log a warning listing any non-empty skipped files."""
    if non_empty_files := [file.name for file in skipped_files if file.size]:
        _log.warning(
            "Not reading these notes or unfinished files in %s: %s",
            root.location(),
            ", ".join(non_empty_files),
        )


def is_hidden(file: StoredFile) -> bool:
    """Return whether Spark skips the file because of its name or the name of a parent directory."""
    return bool(_HIDDEN_PATTERN.search(file.name))


def find_unreachable_files(path: str, files: Iterable[StoredFile]) -> list[StoredFile]:
    """Return the files that a scan of ``path`` would miss."""
    # Hadoop cannot expand a glob pattern through a path component that contains a colon.
    all_unreachable = literal(path) != path and ":" in path.split(":/", 1)[-1]
    return [file for file in files if all_unreachable or is_hidden(file)]


def mount(aliases: Mapping[StoredFile, str]) -> tuple[str, dict[str, str]]:
    """Return the URI of a ViewFs that exposes each file under its alias, and the reader options that configure it."""
    mount_table = f"files{uuid.uuid4().hex}"
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link.{alias}": file.uri
        for file, alias in aliases.items()
    }
    return f"viewfs://{mount_table}", PLAIN_LOCAL_FILES | links
