"""Read-only arrays that every task maps from one file.

The file is handed to Spark, which copies it once to each executor, replacements for lost
ones included.  Python workers on a machine map the same copy, so they share its memory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

_STAGED: list[tempfile.TemporaryDirectory] = []


class SharedArrays:
    """Named arrays in one file, opened by name in tasks."""

    def __init__(self, spark: SparkSession, arrays: dict[str, np.ndarray]) -> None:
        folder = tempfile.TemporaryDirectory(prefix="arrays-")
        _STAGED.append(folder)  # Spark serves the file from here until the program ends
        self.name = f"{uuid.uuid4().hex}.arrays"
        self.parts, at = {}, 0
        path = os.path.join(os.path.realpath(folder.name), self.name)
        with open(path, "wb") as out:
            for key, array in arrays.items():
                out.write(b"\0" * (-at % 8))
                at += -at % 8
                self.parts[key] = (at, array.dtype.str, len(array))
                out.write(array.tobytes())
                at += array.nbytes
        spark.sparkContext.addFile(path)

    def open(self) -> dict[str, np.ndarray]:
        filled = any(size for _, _, size in self.parts.values())  # empty files cannot be mapped
        mapped = np.memmap(SparkFiles.get(self.name), np.uint8, "r") if filled else np.empty(0, np.uint8)
        return {key: mapped[at:at + size * np.dtype(kind).itemsize].view(kind)
                for key, (at, kind, size) in self.parts.items()}
