"""Files in the shared folder, opened from tasks by path or URI."""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, GCS) and the path within it."""
    if path.startswith("file:/"):
        path = "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)


def save_array(path: str, values: np.ndarray) -> None:
    """Writes an array under its final name only once it is complete, so a task may run twice."""
    system, place = locate(path)
    part = f"{place}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).tobytes())
    system.move(part, place)


def open_array(path: str, kind: str) -> np.ndarray:
    """A saved array: mapped into memory where the folder is mounted, else read."""
    system, place = locate(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(place, dtype=kind, mode="r") if system.get_file_info(place).size else np.zeros(0, dtype=kind)
    with system.open_input_file(place) as source:
        return np.frombuffer(source.read(), dtype=kind)
