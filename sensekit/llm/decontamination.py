"""Passages of a benchmark inside documents.

Every ten consecutive words of a benchmark item form a window. One Aho-Corasick automaton holds the windows of all items;
a document is normalised and read once, and what matches is mapped back to places in the original text.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from functools import reduce

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import add_computed
from .storage import stored

WINDOW = 10
BLOCK_BYTES = 8 << 20  # item text that one automaton holds
FOUND = "n_words bigint, hit_words array<int>, items array<string>, passages array<struct<start: int, end: int>>"

# ASCII letters (lower-cased) and digits stay, other ASCII bytes part words; bytes of other characters stay.
_NORMAL = bytes(
    ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)
) + bytes(range(128, 256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def normal_words(text: str | None) -> list[bytes]:
    """The words of ``text``: A-Z lower-cased, parted by ASCII characters that are neither letter nor digit."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def item_windows(items: list[tuple[str, str]], width: int = WINDOW) -> dict[bytes, list[str]]:
    """The items of every window. An item of fewer words than ``width`` is one window, an empty one has none."""
    windows = defaultdict(set)
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows[b" ".join(words[i : i + width])].add(item)
    return {w: sorted(of) for w, of in windows.items()}


def word_runs(text: str, positions: list[int]) -> list[dict]:
    """Start and end, in code points of ``text``, of the runs of neighbouring words at the sorted ``positions``."""
    spans = [m.span() for m in _WORD.finditer(text.translate(_UPPER))]
    runs = np.split(positions, np.flatnonzero(np.diff(positions) > 1) + 1)
    return [{"start": spans[r[0]][0], "end": spans[r[-1]][1]} for r in runs]


class PassageFinder:
    """Finds windows of benchmark items in texts."""

    def __init__(self, windows: dict[bytes, list[str]]):
        self.automaton = ahocorasick.Automaton()
        for window, items in windows.items():
            # One character per byte; the spaces around make windows match whole words only.
            self.automaton.add_word(f" {window.decode('latin-1')} ", (len(window), window.count(b" ") + 1, items))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[int], list[str], list[dict]]:
        """Number of words, positions of words inside windows, their items, and the passages in code points."""
        words = normal_words(text)
        if not words or not len(self.automaton):
            return len(words), [], [], []
        normal = f" {b' '.join(words).decode('latin-1')} "
        matches = list(self.automaton.iter(normal))
        if not matches:
            return len(words), [], [], []
        starts = np.cumsum([1] + [len(w) + 1 for w in words])
        edges, items = np.zeros(len(words) + 1, int), set()
        first = np.searchsorted(starts, [end - length for end, (length, _, _) in matches])
        for at, (_, (_, n, of)) in zip(first, matches):
            edges[at] += 1
            edges[at + n] -= 1
            items.update(of)
        hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
        return len(words), hit.tolist(), sorted(items), word_runs(text, hit)


_FINDERS: dict[str, PassageFinder] = {}


def _finder(windows: Broadcast, block_id: str) -> PassageFinder:
    """This Python worker's automaton for a block of items; only the last one stays."""
    if block_id not in _FINDERS:
        _FINDERS.clear()
        _FINDERS[block_id] = PassageFinder(windows.value)
    return _FINDERS[block_id]


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """``benchmark`` in parts of about ``block_bytes``, by a hash of the item; mostly one."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + total // block_bytes
    return [benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == i) if n > 1 else benchmark for i in range(n)]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", width: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``found``: n_words, hit_words, items and passages of every document.

    ``hit_words`` are the positions of words inside an occurrence of any window, ``items`` the ids of the items concerned,
    as sorted strings, and ``passages`` the runs of hit words in the original text. Null texts have no words. A benchmark
    too large for one automaton is searched block by block, with the same result: each block leaves only what it hit.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text"))
    items = benchmark.where(F.col("text").isNotNull()).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    blocks = _blocks(items, block_bytes)
    if len(blocks) == 1:
        return _search(rows, blocks[0], width).select("row", "found")
    key = F.sha2("text", 256).alias("text_key")
    hits = [
        stored(_search(rows.select("text"), block, width).where(F.size("found.hit_words") > 0).select(key, "found.hit_words", "found.items"), "block-hits")
        for block in blocks
    ]
    merged = reduce(DataFrame.unionByName, hits).groupBy("text_key").agg(
        *[F.sort_array(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("hit_words", "items")]
    )
    joined = rows.withColumn("text_key", key).join(stored(merged, "benchmark-hits"), "text_key", "left")
    return add_computed(joined, "found", FOUND, ["text", "hit_words", "items"], lambda: _place).select("row", "found")


def _search(rows: DataFrame, block: DataFrame, width: int) -> DataFrame:
    """``rows`` plus ``found``: the windows of one block of items in the column ``text``."""
    windows = rows.sparkSession.sparkContext.broadcast(item_windows([tuple(r) for r in block.collect()], width))
    block_id = uuid.uuid4().hex
    return add_computed(rows, "found", FOUND, ["text"], lambda: _finder(windows, block_id).find)


def _place(text: str | None, hit_words: list[int] | None, items: list[str] | None) -> tuple[int, list[int], list[str], list[dict]]:
    """``found`` of a text whose hit words are known."""
    return len(normal_words(text)), hit_words or [], items or [], word_runs(text, hit_words) if hit_words else []


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark window, unchanged."""
    return find_passages(docs, benchmark, text).where(F.size("found.hit_words") == 0).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    hits = F.size("found.hit_words").cast("long")
    return found.select(
        "row.doc_id", "found.n_words", hits.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"), "found.passages",
    )
