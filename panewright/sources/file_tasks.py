"""Executor-side file I/O for what Spark's sources cannot do: write binary files and list hidden or empty ones.

The module is pickled by value with the tasks, so executors do not need the library installed.
"""

from __future__ import annotations

import errno
import posixpath
import sys
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_CONTENT_BATCH_BYTES = 32 * 2**20
_ENTRIES_PER_BATCH = 10_000
# Errors caused by an invalid path, which a retry would not fix.
_BAD_PATH_ERRORS = (
    errno.EEXIST,
    errno.EINVAL,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
)


def list_folders(root_uri: str, batches: Batches) -> Batches:
    """Yield the direct entries of each ``file_path`` folder under the root, in batches of bounded size."""
    filesystem, root = _resolve_filesystem(root_uri)
    for batch in batches:
        for folder in batch["file_path"].to_pylist():
            entries = filesystem.get_file_info(
                fs.FileSelector(posixpath.join(root, folder))
            )
            for start in range(0, len(entries), _ENTRIES_PER_BATCH):
                yield _entry_batch(folder, entries[start : start + _ENTRIES_PER_BATCH])


def describe_file(root_uri: str, name: str, _: Batches) -> Batches:
    """Yield the metadata of one file directly under the root, without listing the folder."""
    filesystem, root = _resolve_filesystem(root_uri)
    yield _entry_batch("", [filesystem.get_file_info(posixpath.join(root, name))])


def read_contents(root_uri: str, batches: Batches) -> Batches:
    """Read each ``file_path`` into a ``content`` column, yielding batches of bounded size."""
    filesystem, root = _resolve_filesystem(root_uri)
    for batch in batches:
        start, buffered_bytes, contents = 0, 0, []
        for position, path in enumerate(batch["file_path"].to_pylist(), start=1):
            with filesystem.open_input_file(posixpath.join(root, path)) as source:
                contents.append(source.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _CONTENT_BATCH_BYTES or position == len(batch):
                yield batch[start:position].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                start, buffered_bytes, contents = position, 0, []


def write_contents(root_uri: str, batches: Batches) -> Batches:
    """Write each ``content`` to its ``file_path`` and report success in ``is_written``. Retries are idempotent."""
    filesystem, root = _resolve_filesystem(root_uri)
    create_dir_cached = lru_cache(_ENTRIES_PER_BATCH)(filesystem.create_dir)

    def write_file(path: str, content: pa.BinaryScalar) -> bool:
        try:
            create_dir_cached(posixpath.dirname(f"{root}/{path}"))
            with filesystem.open_output_stream(
                f"{root}/{path}", compression=None
            ) as sink:
                sink.write(content.as_buffer())
        except OSError as error:
            if error.errno not in _BAD_PATH_ERRORS:
                raise
            return False
        return True

    for batch in batches:
        results = list(
            map(write_file, batch["file_path"].to_pylist(), batch["content"])
        )
        yield pa.record_batch(
            {
                "file_path": batch["file_path"],
                "is_written": pa.array(results, pa.bool_()),
            }
        )


def _entry_batch(folder: str, entries: list[fs.FileInfo]) -> pa.RecordBatch:
    mtimes_us = [
        None if entry.mtime_ns is None else entry.mtime_ns // 1000 for entry in entries
    ]
    return pa.record_batch(
        {
            "file_path": pa.array(
                [posixpath.join(folder, entry.base_name) for entry in entries],
                pa.string(),
            ),
            "is_dir": pa.array(
                [entry.type == fs.FileType.Directory for entry in entries], pa.bool_()
            ),
            "file_size": pa.array([entry.size for entry in entries], pa.int64()),
            "modified_at": pa.array(mtimes_us, pa.timestamp("us")),
        }
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. Arrow needs an escaped path and ``s3`` for ``s3a``."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
