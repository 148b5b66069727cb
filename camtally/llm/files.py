"""Files that tasks write and read themselves, in a folder that all executors share."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1))


@contextmanager
def created(url: str) -> Iterator[pa.NativeFile]:
    """A file that gets its name only when it is whole, so a lost task leaves no torn file there."""
    store, path = _resolve_filesystem(url)
    folder = posixpath.dirname(path)
    store.create_dir(folder)
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    with store.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    store.move(draft, path)


def open_random_access(url: str) -> pa.NativeFile:
    """A file for random access. It is memory-mapped if the folder is mounted."""
    store, path = _resolve_filesystem(url)
    is_mounted = isinstance(store, fs.LocalFileSystem)
    return pa.memory_map(path) if is_mounted else store.open_input_file(path)


def save_arrays(url: str, arrays: Sequence[np.ndarray]) -> None:
    """Store arrays as one row of lists in an Arrow file, which can be used without parsing."""
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    row = pa.record_batch(columns, [str(place) for place in range(len(columns))])
    with created(url) as stream, pa.ipc.new_file(stream, row.schema) as writer:
        writer.write(row)


def mmap_arrays(url: str) -> list[np.ndarray]:
    """Read-only views of saved arrays. From a store that cannot be mapped, they are read in."""
    row = pa.ipc.open_file(open_random_access(url)).get_batch(0)
    return [column.values.to_numpy() for column in row.columns]
