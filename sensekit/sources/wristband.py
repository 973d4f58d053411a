"""Zip archives of research wristbands: sampled signals and inter-beat intervals.

A sampled signal's file holds its start (epoch seconds), its rate (Hz) and one sample a line; acceleration has three values
a line. ``IBI.csv`` holds the start and then lines of ``offset,interval`` in seconds.
"""

from __future__ import annotations

import base64
import binascii
import io
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNALS = ("ACC", "HR", "BVP", "EDA", "TEMP", "IBI")
SAMPLE_SCHEMA = "pid string, device_id string, signal string, timestamp long, value double, x double, y double, z double"
_BLOCK = 100_000


def signal_samples(signal: str, text: bytes) -> pd.DataFrame:
    """``timestamp`` (epoch ms, rounded down) and ``value`` of each sample; for ACC also x, y, z, and their magnitude as the value.

    A sample that is no number or was only half written is left out; the samples after it keep their times.
    """
    lines = [line for line in text.decode("ascii", "replace").splitlines() if line.strip()]
    width = {"ACC": 3, "IBI": 2}.get(signal, 1)
    cells = [line.split(",") for line in lines[1 if signal == "IBI" else 2 :]]
    table = pd.DataFrame([c if len(c) == width else [None] * width for c in cells], columns=range(width)).apply(pd.to_numeric, errors="coerce").to_numpy(float)
    start = float(lines[0].split(",")[0]) if lines else 0.0
    if not len(table):
        return pd.DataFrame({"timestamp": np.zeros(0, np.int64), "value": np.zeros(0)})
    offsets = table[:, 0] if signal == "IBI" else np.arange(len(table)) / float(lines[1].split(",")[0])
    good = ~np.isnan(table).any(axis=1)
    table, offsets = table[good], offsets[good]
    # Times that are whole milliseconds but for the last bits of the sum stay whole.
    out = pd.DataFrame({"timestamp": np.floor(np.round((start + offsets) * 1000, 3)).astype(np.int64)})
    if signal == "ACC":
        out[["x", "y", "z"]] = table
        out["value"] = np.sqrt((table**2).sum(axis=1))
    else:
        out["value"] = table[:, -1]
    return out


def _samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["pid", "device_id", "signal", "timestamp", "value", "x", "y", "z"]
    for batch in batches:
        for pid, device, content in zip(batch["pid"], batch["device_id"], batch["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(base64.b64decode(content)))
            except (zipfile.BadZipFile, binascii.Error):
                continue  # a truncated upload has no directory of members
            for signal in SIGNALS:
                try:
                    samples = signal_samples(signal, archive.read(f"{signal}.csv"))
                except (KeyError, zipfile.BadZipFile, zlib.error, EOFError):
                    continue  # this member is missing or damaged; the others are read
                samples = samples.assign(pid=pid, device_id=device, signal=signal).reindex(columns=columns)
                for at in range(0, len(samples), _BLOCK):
                    yield samples.iloc[at : at + _BLOCK]


def read_archives(archives: DataFrame) -> DataFrame:
    """Samples of all readable archives (``pid``, ``device_id``, Base64 ``content``); an archive stored twice counts once."""
    once = archives.select("pid", "device_id", "content").dropDuplicates()
    return once.mapInPandas(_samples, SAMPLE_SCHEMA).withColumn("signal", F.lower("signal"))
