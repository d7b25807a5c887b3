"""A commit log for atomic writes on file systems with atomic directory renames, such as HDFS.

Data is written to a new directory, then published by a sequentially numbered commit marker. Nothing
is modified in place, so readers never see a failed write. Concurrency control is optimistic: if two
writers attempt the same commit number, exactly one succeeds and the other fails.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from cartcast.sources import filesystem

MARKERS_PER_PAGE = 100


class Commit(NamedTuple):
    """A committed write: its sequence number, tag, data directory and writer-defined state."""

    number: int
    tag: str
    folder: str
    state: Mapping[str, Any]


EMPTY_COMMIT = Commit(-1, "", "", {})


class CommitLog:
    """An ordered log of the commits under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._head = EMPTY_COMMIT
        self._writer = uuid4().hex

    def head(self) -> Commit:
        """Return the latest commit, or ``EMPTY_COMMIT``, without scanning the entire log."""
        number = (
            self._highest_listed() if self._head is EMPTY_COMMIT else self._head.number
        )
        while filesystem.exists(self.spark, self._marker(number + 1)):
            number += 1
        self._head = self.get(number)
        return self._head

    def latest(self) -> Commit:
        """Return the latest commit, or raise ``FileNotFoundError`` if the log is empty."""
        if self.head() is EMPTY_COMMIT:
            raise FileNotFoundError(f"Nothing has been stored under {self.root}")
        return self._head

    def get(self, number: int) -> Commit:
        """Return the commit with the given number."""
        if number == (cached_head := self._head).number:
            return cached_head
        marker = json.loads(filesystem.read_claim(self.spark, self._marker(number)))
        return Commit(
            number, marker["tag"], f"{self.root}/{marker['folder']}", marker["state"]
        )

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. This reads the entire log."""
        return [self.get(number) for number in range(self.head().number + 1)]

    def has(self, tag: str) -> bool:
        """Return whether a commit with this tag exists. This reads the entire log."""
        return any(commit.tag == tag for commit in self.commits())

    @contextmanager
    def commit(
        self, tag: str, parent: Commit | None = None, **state: Any
    ) -> Iterator[str]:
        """Yield a new data directory to write to, and commit it unless the block raises.

        The commit fails unless it directly follows ``parent``, which defaults to the current head.
        Pass the commit that the data was derived from. The new commit inherits the parent's state,
        updated with ``state``.
        """
        parent = parent or self.head()
        dir_name = f"{parent.number + 1:010d}.{tag}.{uuid4().hex[:8]}.{self._writer}"
        yield f"{self.root}/{dir_name}"
        marker = json.dumps(
            {"tag": tag, "folder": dir_name, "state": {**parent.state, **state}}
        )
        if not filesystem.claim(self.spark, self._marker(parent.number + 1), marker):
            raise RuntimeError(f"Another writer changed {self.root} in the meantime")

    def folders_before(self, number: int) -> list[str]:
        """List the remaining data directories before commit ``number``, including failed writes."""
        names = filesystem.list_names(self.spark, self.root)
        older_names = (
            name for name in names if name[:10].isdigit() and int(name[:10]) < number
        )
        return [f"{self.root}/{name}" for name in older_names]

    def remove_own(self, folders: Iterable[str]) -> None:
        """Delete the given directories, skipping any that this instance did not create."""
        for folder in folders:
            if folder.endswith(self._writer):
                filesystem.remove_folder(self.spark, folder)

    def _marker(self, number: int) -> str:
        return f"{self.root}/_commits/{number // MARKERS_PER_PAGE}/{number}"

    def _highest_listed(self) -> int:
        def get_max_entry_number(folder: str, default: int) -> int:
            names = filesystem.list_names(self.spark, folder)
            return max((int(name) for name in names if name.isdigit()), default=default)

        page = get_max_entry_number(f"{self.root}/_commits", 0)
        return get_max_entry_number(
            f"{self.root}/_commits/{page}", page * MARKERS_PER_PAGE - 1
        )
