"""File operations that DataFrame readers and writers don't provide, for any Hadoop file system."""

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from itertools import filterfalse
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 32
_SCRATCH_NAME = re.compile("_[0-9a-f]{32}")
_CHECKSUM_NAME = re.compile(r"\..*\.crc")
_READY_MARKER = "_ready"


def map_concurrently(entries: Sequence, func: Callable) -> list:
    """Apply `func` to each entry in a thread pool to overlap I/O waits, and return the results in order."""
    chunk_size = len(entries) // _MAX_CONCURRENT_CALLS + 1
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        chunks = pool.map(
            lambda start: list(map(func, entries[start : start + chunk_size])),
            range(0, len(entries), chunk_size),
        )
        return [result for chunk in chunks for result in chunk]


class Folder:
    """A directory on cluster storage. Handles metadata only, never file contents."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._at("")).toString()

    @cached_property
    def mounted_at(self) -> str | None:
        """The local path for a `file:` URI, otherwise None. Direct OS calls are much faster than the Hadoop API."""
        uri = self._system.makeQualified(self._at("")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def _is_mounted_folder(self, name: str) -> bool:
        return bool(self.mounted_at) and os.path.isdir(f"{self.mounted_at}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or its entry `name`, exists."""
        if self.mounted_at:
            return os.path.exists(f"{self.mounted_at}/{name}".rstrip("/"))
        return self._system.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._at(""))

    def names(self, name: str = "") -> list[str]:
        """List the sorted entries of the directory or its subdirectory `name`. Empty if it doesn't exist."""
        if self._is_mounted_folder(name):
            return sorted(
                filterfalse(
                    _CHECKSUM_NAME.fullmatch, os.listdir(f"{self.mounted_at}/{name}")
                )
            )
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(name))
        )

    def version(self) -> str:
        """Return a single file's fingerprint (size and modification time) for change detection."""
        status = self._system.getFileStatus(self._at(""))
        return f"{status.getLen()}-{status.getModificationTime()}"

    def mark(self, name: str) -> None:
        """Create the empty marker file `name`, failing if it already exists."""
        self._system.create(self._at(name), False).close()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, creating the destination's parent directory if needed."""
        if self._is_mounted_folder(name):
            if not self._is_mounted_folder(parent := os.path.dirname(new_name)):
                os.makedirs(f"{self.mounted_at}/{parent}", exist_ok=True)
            os.rename(f"{self.mounted_at}/{name}", f"{self.mounted_at}/{new_name}")
            return
        target = self._at(new_name)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._at(name), target):
            raise OSError(f"Could not move {name!r} to {new_name!r} in {self.path}")

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield a unique temporary entry name that readers ignore. The entry is deleted on exit."""
        name = f"_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._system.delete(self._at(name), True)

    @contextmanager
    def replacing(self, name: str = "", levels: int = 0) -> Iterator[str]:
        """Yield a staging path whose contents replace the entry `name` only if the `with` block succeeds.

        If `levels` is set, staged partitions at that depth are swapped in individually and all other
        partitions are preserved. Replaced data is moved to `_replaced` rather than deleted.
        """
        self.finish_replacing()
        with self.scratch() as staging_dir:
            yield f"{self.path}/{staging_dir}/{name}"
            self.mark(f"{staging_dir}/{_READY_MARKER}-{levels}-{quote(name, safe='')}")
            self._put_in_place(staging_dir, name, levels)

    def finish_replacing(self) -> None:
        """Commit fully staged writes left behind by a killed process. Only the writer may call this."""
        for staging_dir in filter(_SCRATCH_NAME.fullmatch, self.names()):
            for marker in (
                entry
                for entry in self.names(staging_dir)
                if entry.startswith(_READY_MARKER)
            ):
                _, levels, name = marker.split("-", 2)
                if self.exists(f"{staging_dir}/{unquote(name)}"):
                    self._put_in_place(staging_dir, unquote(name), int(levels))
                self.move(f"{staging_dir}/{marker}", f"{staging_dir}/_finished")

    def _put_in_place(self, staging_dir: str, name: str, levels: int) -> None:
        def move_or_list_partitions(entry: str) -> list[str]:
            if self.exists(entry):
                return [
                    f"{entry}/{partition}"
                    for partition in self.names(f"{staging_dir}/{entry}")
                    if "=" in partition
                ]
            self.move(f"{staging_dir}/{entry}", entry)
            return []

        entries = [name]
        for _ in range(levels):
            entries = [
                partition
                for partitions in map_concurrently(entries, move_or_list_partitions)
                for partition in partitions
            ]
        map_concurrently(entries, lambda entry: self._swap(staging_dir, entry))

    def _swap(self, staging_dir: str, name: str) -> None:
        if target_existed := self.exists(name):
            self.move(name, f"_replaced/{staging_dir}/{name}")
        try:
            self.move(f"{staging_dir}/{name}", name)
        except BaseException:
            if target_existed:
                self.move(f"_replaced/{staging_dir}/{name}", name)
            raise
