"""Fault injection that simulates a machine failure during a commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from rowgauge.sources.storage import Folder


@contextmanager
def stopping_at_commit(number: int, *, published: bool = False) -> Iterator[None]:
    """Inject a failure once commit ``number`` (zero-based) has written all its data, and expect the block to raise.

    The failure occurs just before the commit is published, or just after if ``published`` is true.
    """
    original_create = Folder.create

    def create_or_fail(folder: Folder, name: str, content: str) -> None:
        should_fail = int(Path(name).stem) >= number
        if published or not should_fail:
            original_create(folder, name, content)
        if should_fail:
            raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(Folder, "create", create_or_fail)
        yield
