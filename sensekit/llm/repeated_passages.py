"""Passages that occurred before, byte by byte, found with a run-length compressed index.

A byte is removed if a string of 100 bytes that covers it also starts earlier in the corpus. Each such string is sent to the place
that its own content names: the smallest hash among its 32-byte pieces. Equal strings therefore meet, and neighbouring
strings mostly travel together as one slice of text. Pieces that many documents share do not name a place while a string holds
any other, so that a common passage does not draw all documents to one task.

Where slices meet, equal ones are found by lookup. The different ones are indexed: their Burrows-Wheeler transform is cut into runs
of equal characters, and only at the run heads it is stored which suffix comes before in sorted order and how much text both
share. Read from left to right, the text then gives its matching statistics: past a sampled position the match moves along and
gets shorter by one, until the next sample. Matches of 100 bytes or more link equal strings; all but the earliest go.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import map_rows
from .storage import stored

LENGTH = 100
PIECE = 32
BATCH_BYTES = 3 << 19
LONG_TEXT = 1 << 19  # longer texts are cut, with overlap
BUCKET_BYTES = 8 << 20  # text whose slices one step holds at a time
INDEX_BYTES = 1 << 20
SAMPLED_DOCUMENTS = 1000
COMMON_SHARE = 0.02  # pieces in more of the sampled documents are common
END = 255  # ends each slice; occurs in no UTF-8 text
NO_ID = -(1 << 63)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


class Slicer:
    """Cuts texts into slices whose strings share the piece with the smallest hash."""

    def __init__(self, common: np.ndarray):
        size = BATCH_BYTES + LONG_TEXT + LENGTH + 2
        self.up, self.down = _powers(FACTOR, size), _powers(INVERSE, size)
        self.codes = _powers(0x2545F4914F6CDD1D, 257)[1:]
        self.common = np.sort(common.astype(np.uint64))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.common >> np.uint64(48)] = True

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """A hash of every piece of ``data``."""
        sums = np.cumsum(self.codes[data] * self.down[: len(data)], dtype=np.uint64)
        sums[PIECE:] -= sums[:-PIECE].copy()
        h = sums[PIECE - 1 :] * self.up[: len(data) - PIECE + 1]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    def slices(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, number of strings, hash and whether the piece repeats, for each slice of ``data`` between the ``ends``."""
        h = self.hashes(data)
        order = (h >> np.uint64(25)) << np.uint64(24)
        if len(self.common):
            suspects = np.flatnonzero(self.maybe[h >> np.uint64(48)])
            order[suspects[np.isin(h[suspects], self.common)]] |= np.uint64(1 << 63)
        least = order | np.arange(len(h), dtype=np.uint64)
        span, windows = 1, LENGTH - PIECE + 1
        while span * 2 <= windows:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < windows:
            least = np.minimum(least[: span - windows], least[windows - span :])
        at = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        key = h[at]
        # Strings that reach over the end of a text are none.
        first = np.concatenate([[0], ends[:-1] + 1])
        whole = ends - first >= LENGTH
        first, last = first[whole], ends[whole] - LENGTH + 1
        changed = np.concatenate([[True], key[1:] != key[:-1]])
        changed[first] = True
        changed[last[last < len(changed)]] = True
        start = np.flatnonzero(changed)
        stop = np.append(start[1:], len(key))
        inside = np.searchsorted(first, start, "right") - 1
        real = (inside >= 0) & (start < last[inside]) if len(first) else np.zeros(len(start), bool)
        start, stop = start[real], stop[real]
        return start, stop - start, key[start], at[start] != at[stop - 1]


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start..start+length-1 of each row, one after the other."""
    before = np.cumsum(length) - length
    return np.arange(length.sum()) + np.repeat(start - before, length)


def deal_slices(docs: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """Slices of all texts, packed by bucket: head (hash, document, start, number of strings) and body (text)."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def deal(rows: Iterator[tuple]) -> Iterator[tuple]:
        slicer, packer = Slicer(shared.value), zstandard.ZstdCompressor(1)
        held: list[tuple] = []

        def pack() -> Iterator[tuple]:
            parts = [part for *_, part in held]
            data = np.frombuffer(bytes([END]).join(parts) + bytes([END]), np.uint8)
            sizes = np.array([len(p) for p in parts])
            ends = np.cumsum(sizes + 1) - 1
            start, n, key, repeats = slicer.slices(data, ends)
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            of = np.searchsorted(ends, start)
            ids, tags, offsets = (np.array(c, t) for c, t in zip(zip(*[h[:3] for h in held]), (np.int64, np.uint32, np.int64)))
            inner = start - (ends - sizes)[of] + offsets[of]
            columns = [key, ids[of], tags[of], inner.astype(np.uint32), (n * 2 + repeats).astype(np.uint32)]
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            for rows in np.split(order, cuts) if len(order) else ():
                body = data[_ranges(start[rows], n[rows] + LENGTH - 1)]
                yield int(bucket[rows[0]]), packer.compress(b"".join([c[rows].tobytes() for c in columns])), packer.compress(body.tobytes())

        size = 0
        for doc_id, text in rows:
            tag = zlib.crc32(text)
            for offset in range(0, max(len(text) - LENGTH + 1, 0), LONG_TEXT):
                held.append((NO_ID if doc_id is None else doc_id, tag, offset, text[offset : offset + LONG_TEXT + LENGTH - 1]))
                size += len(held[-1][3]) + 1
                if size >= BATCH_BYTES:
                    yield from pack()
                    held.clear()
                    size = 0
        if held:
            yield from pack()

    return map_rows(docs, "bucket int, head binary, body binary", deal, 64)


def suffix_array(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The suffixes of ``data`` in sorted order, by doubling the sorted length; ``words`` are the 8 bytes from each place."""
    n = len(data)
    order = np.argsort(words[:n])
    head = np.concatenate([[True], words[order[1:]] != words[order[:-1]]])
    group = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = group, -1
    open_places, length = np.arange(n), 8
    while True:
        # Places whose group holds more than one suffix.
        alone = head[open_places] & np.append(head, True)[open_places + 1]
        open_places = open_places[~alone]
        if not len(open_places):
            return order
        here = order[open_places]
        key = (rank[here] << 32) + rank[np.minimum(here + length, n)] + 1
        sort = np.argsort(key)
        order[open_places], key = here[sort], key[sort]
        head[open_places] = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[open_places]] = np.maximum.accumulate(np.where(head[open_places], open_places, 0))
        length *= 2


def sample_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run-length index of ``data``: for each head of a run in its Burrows-Wheeler transform, in text order, the place, the
    place of the suffix sorted just before, and the length that both share."""
    n = len(data)
    words = np.concatenate([data, np.zeros(16, np.uint8)]).astype(np.uint64)
    for shift in (1, 2, 4):
        words = (words[:-shift] << np.uint64(8 * shift)) | words[shift:]
    order = suffix_array(data, words)
    before = np.where(order > 0, data[order - 1].astype(np.int16), -1)
    heads = np.flatnonzero(before[1:] != before[:-1]) + 1
    place, near = order[heads], order[heads - 1]
    shared, active = np.zeros(len(heads), np.int64), np.arange(len(heads))
    while len(active):
        at = shared[active]
        one, other = place[active] + at, near[active] + at
        differ = words[np.minimum(one, n)] ^ words[np.minimum(other, n)]
        same = differ == 0
        # The number of equal leading bytes, from the place of the highest bit that differs.
        bits = np.frexp((differ[~same] >> np.uint64(1)).astype(np.float64) + 0.5)[1]
        shared[active[~same]] += (64 - np.clip(bits + 1, 1, 64)) // 8
        active = active[same & (np.maximum(one, other) < n)]
        shared[active] += 8
    shared = np.minimum(shared, n - np.maximum(place, near))
    text_order = np.argsort(place)
    return place[text_order], near[text_order], shared[text_order]


def seen_before(data: np.ndarray) -> np.ndarray:
    """Which places of ``data`` start a string of LENGTH bytes that also starts at an earlier place."""
    n = len(data)
    place, near, shared = sample_runs(data)
    # Until the next sample, the match of a place is that of the place before, moved on and one shorter.
    reach = np.minimum(np.append(place[1:], n) - place, shared - LENGTH + 1)
    long = reach > 0
    place, near, reach = place[long], near[long], reach[long]
    root = np.arange(n)
    root[_ranges(place, reach)] = _ranges(near, reach)
    while True:
        further = root[root]
        if np.array_equal(further, root):
            break
        root = further
    earliest = np.arange(n)
    np.minimum.at(earliest, root, np.arange(n))
    return earliest[root] < np.arange(n)


def _read(packed: list[tuple]) -> Iterator[tuple]:
    """Document, start and number of strings to remove, for one bucket of slices."""
    reader = zstandard.ZstdDecompressor()
    columns: list[list[np.ndarray]] = [[], [], [], [], []]
    for head, _ in packed:
        data = reader.decompress(head)
        rows, at = len(data) // 28, 0
        for column, kind in zip(columns, (np.uint64, np.int64, np.uint32, np.uint32, np.uint32)):
            column.append(np.frombuffer(data, kind, rows, at))
            at += column[-1].nbytes
    per_block = [len(c) for c in columns[0]]
    key, doc, tag, start, n = (np.concatenate(c) for c in columns)
    repeats, n = n % 2 == 1, (n // 2).astype(np.int64)
    order = np.lexsort((start, tag, doc, key))
    same = key[order[1:]] == key[order[:-1]]
    wanted = np.concatenate([[False], same]) | np.concatenate([same, [False]]) | repeats[order]
    order = order[wanted]
    needed = np.zeros(len(key), bool)
    needed[order] = True
    text: dict[int, bytes] = {}
    base = 0
    for (_, body), rows in zip(packed, per_block):
        data, lengths = reader.decompress(body), n[base : base + rows] + LENGTH - 1
        stops = np.cumsum(lengths)
        for i in np.flatnonzero(needed[base : base + rows]).tolist():
            text[base + i] = data[stops[i] - lengths[i] : stops[i]]
        base += rows
    group: list[int] = []  # different slices of one hash, in corpus order
    batch: list[int] = []
    size, last = 0, None
    first: dict[bytes, int] = {}

    def indexed() -> Iterator[tuple]:
        data = np.frombuffer(b"".join([text[i] + bytes([END]) for i in batch]), np.uint8)
        found = seen_before(data)
        lengths = n[batch]
        begins = np.cumsum(lengths + LENGTH) - lengths - LENGTH
        real = np.zeros(len(data) + 1, bool)
        real[_ranges(begins, lengths)] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], found & real[:-1], [False]])))
        for a, b in edges.reshape(-1, 2).tolist():
            at = int(np.searchsorted(begins, a, "right")) - 1
            i = batch[at]
            yield int(doc[i]), int(tag[i]), int(start[i]) + a - int(begins[at]), b - a

    for i in [*order.tolist(), None]:
        if i is None or key[i] != last:
            if len(group) > 1 or any(repeats[j] for j in group):
                batch += group
                size += sum(len(text[j]) for j in group)
            if batch and (i is None or size >= INDEX_BYTES):
                yield from indexed()
                batch, size = [], 0
            if i is None:
                return
            group, first, last = [], {}, key[i]
        known = first.setdefault(text[i], i)
        if known == i:
            group.append(i)
        elif (doc[i], tag[i], start[i]) != (doc[known], tag[known], start[known]):
            yield int(doc[i]), int(tag[i]), int(start[i]), int(n[i])


def find_repeats(docs: DataFrame) -> DataFrame:
    """For each document with repeated strings: id, tag (of its text), and starts and lengths of what repeats, unordered."""
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1
    slices = deal_slices(docs, buckets, common_pieces(docs)).repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket")

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, last = [], None
        for bucket, *packed in rows:
            if bucket != last and held:
                yield from _read(held)
                held = []
            held.append(packed)
            last = bucket
        if held:
            yield from _read(held)

    found = map_rows(slices, "id bigint, tag bigint, start bigint, n bigint", search, 4096)
    return found.groupBy("id", "tag").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("lengths"))


def common_pieces(docs: DataFrame) -> np.ndarray:
    """Hashes of the pieces that many documents share, judged by a fixed number of documents picked by hash.

    They only decide where strings meet, not what is found.
    """
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLED_DOCUMENTS)

    def pieces(rows: Iterable[tuple]) -> Iterator[tuple]:
        slicer = Slicer(np.zeros(0))
        for (text,) in rows:
            for offset in range(0, max(len(text) - PIECE + 1, 0), LONG_TEXT):
                data = np.frombuffer(text[offset : offset + LONG_TEXT + PIECE - 1], np.uint8)
                for piece in np.unique(slicer.hashes(data)).view(np.int64).tolist():
                    yield (piece,)

    counts = map_rows(docs.join(F.broadcast(ids), "doc_id").select("text"), "piece bigint", pieces, 4096).groupBy("piece").count()
    common = counts.where(F.col("count") > SAMPLED_DOCUMENTS * COMMON_SHARE).select("piece").collect()
    return np.array([r.piece for r in common], np.int64).view(np.uint64)


def cut(text: bytes, starts: list[int] | None, lengths: list[int] | None) -> tuple[bytes, int]:
    """What is left of ``text``, and the number of separate stretches removed."""
    left, spans, end = [], 0, 0
    for start, n in sorted(zip(starts or (), lengths or ())):
        if start > end or not spans:
            left.append(text[end:start])
            spans += 1
        end = max(end, start + n + LENGTH - 1)
    return b"".join([*left, text[end:]]), spans


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """For each document (doc_id, text): n_bytes, n_removed, n_spans (stretches removed), and a digest of the bytes left.

    ``kept`` holds these bytes themselves, or null without ``with_text``; a cut may fall inside a character.

    Earlier means a smaller doc_id, or the same document further left; documents without an id come first, different texts
    under one id follow each other in a fixed order, and repeated rows count as one document. Null texts count as empty.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    found = stored(find_repeats(docs), "repeats")
    keyed = docs.withColumn("id", F.coalesce("doc_id", F.lit(NO_ID))).withColumn("tag", F.crc32("text"))
    joined = keyed.join(found, ["id", "tag"], "left").select("doc_id", "text", "starts", "lengths")

    def trim(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, starts, lengths in rows:
            left, spans = cut(text, starts, lengths)
            yield doc_id, len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest(), left if with_text else None

    out = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return map_rows(joined, out, trim)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats in all of ``documents``, and a digest of what is left."""
    return remove_repeats(read_table(spark, data_dir, "documents"), with_text=False).drop("kept")
