"""Reading tokenizer files for use in Spark tasks."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a vocabulary file, read on the driver and sent to every executor once."""
    size = os.path.getsize(path)
    if size > MAX_FILE_BYTES:
        raise ValueError(f"{path} has {size} bytes; a tokenizer file of at most {MAX_FILE_BYTES} is expected")
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
