"""Near-duplicate documents by weighted MinHash with darts.

A text is the multiset of its five-word windows. Every window owns a strip of weight one per occurrence; darts hit the strip
at random times that depend on the window alone. A text keeps, for each of ``COORDINATES`` coordinates, the earliest dart that
hits it. Two texts agree on a coordinate with the probability of their weighted Jaccard similarity, and the time limit for
darts falls with the text's weight, so that long texts cost little more than reading them.

Texts that agree on a band of coordinates share a bucket. In each bucket every text is first compared with the bucket's leaders,
exactly, and texts at or above the threshold are linked. Where that leaves several classes among a bucket's texts, an exact
search by rare windows finds the links that are still missing. Connected texts form a class.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import add_computed
from .components import connected_components
from .storage import stored

WIDTH = 5
BANDS, ROWS = 30, 5
COORDINATES = BANDS * ROWS
SIMILARITY = 0.8

_ODD = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    """Powers of an odd number and of its inverse, modulo 2**64, up to ``n``."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << n.bit_length()
        for name, base in (("_powers", _ODD), ("_inverses", pow(_ODD, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_words(text: str | None) -> str:
    """The lower-cased words of a text, joined by one space."""
    return " ".join((text or "").lower().split())


def window_hashes(words: str, width: int = WIDTH) -> np.ndarray:
    """A 64-bit hash for each window of ``width`` words; a shorter text is one window, an empty one too.

    Windows are cut out of one running polynomial hash of the text. A window's second occurrence hashes differently from
    its first, and so on: occurrences are the units of weight.
    """
    data = np.frombuffer(words.encode("utf-8", "replace"), np.uint8)
    _grow(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[: len(data)])])
    starts = np.concatenate([[0], np.flatnonzero(data == 32) + 1])
    ends = np.append(starts[1:] - 1, len(data))
    if len(starts) > width:
        starts, ends = starts[: 1 - width], ends[width - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    hashes = np.sort(mix((sums[ends] - sums[starts]) * _inverses[starts]))
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    if new.all():
        return hashes
    first = np.maximum.accumulate(np.where(new, np.arange(len(hashes)), 0))
    return mix(hashes + (np.arange(len(hashes)) - first).astype(np.uint64) * np.uint64(_ODD))


def earliest_darts(units: np.ndarray, k: int = COORDINATES) -> np.ndarray:
    """The earliest dart on each of ``k`` coordinates, over the weight units of a text."""
    limit = (k * np.log(k) + 3 * k) / len(units)
    while True:
        alive, time, drawn = units, np.zeros(len(units)), 0
        darts, times = [], []
        block = max(1, int(limit))
        while len(alive):  # each unit's darts come at growing times; it drops out beyond the limit
            draws = (np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * np.uint64(_ODD))[None, :]
            hits = mix(alive[:, None] + draws)
            at = time[:, None] + np.cumsum(-np.log(((hits >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53), axis=1)
            early = at < limit
            darts.append(hits[early])
            times.append(at[early])
            on = early[:, -1]
            alive, time, drawn = alive[on], at[on, -1], drawn + block
        hits, at = np.concatenate(darts), np.concatenate(times)
        order = np.argsort(-at)
        hits = hits[order]
        signature, full = np.zeros(k, np.uint64), np.zeros(k, bool)
        where = (mix(hits ^ np.uint64(_ODD)) % np.uint64(k)).astype(np.int64)
        signature[where] = hits  # of several darts on a coordinate the last written is the earliest
        full[where] = True
        if full.all():
            return signature
        limit *= 2


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of coordinates; equal bands at different places have different keys."""
    keys = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(_ODD)
    for column in signature.reshape(bands, -1).T:
        keys = mix(keys ^ column) + np.uint64(1)
    return keys.view(np.int64)


def content_hash(words: str) -> bytes:
    return hashlib.blake2b(words.encode("utf-8", "replace"), digest_size=16).digest()


def _sketch():
    def one(text: str | None) -> tuple:
        words = text_words(text)
        return content_hash(words), band_keys(earliest_darts(window_hashes(words)))

    return one


def _windows():
    def one(text: str | None) -> tuple:
        words = text_words(text)
        return content_hash(words), window_hashes(words).astype(np.uint32).view(np.int32)

    return one


def _similar(pairs: DataFrame, windows: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose weighted Jaccard similarity reaches ``similarity``."""
    left = windows.select(F.col("content").alias("a"), F.col("units").alias("units_a"))
    right = windows.select(F.col("content").alias("b"), F.col("units").alias("units_b"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("units_a", "units_b"))
    return both.where(common >= similarity * (F.size("units_a") + F.size("units_b") - common)).select("a", "b")


def shared_buckets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts of all buckets that hold several (bucket, content, n), and the leaders of these buckets (bucket, leaders).

    A bucket has two leaders: the text whose buckets are the fullest, which is close to most others in a group of edited
    copies, and one picked by hash.
    """
    members = sketches.select("content", F.explode("bands").alias("bucket")).distinct()
    full = stored(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "full-buckets")
    members = stored(members.join(full, "bucket"), "bucket-members")
    weight = members.groupBy("content").agg(F.sum("n").alias("weight"))
    central = F.max(F.struct("weight", "content")).alias("central")
    other = F.min(F.struct(F.xxhash64("content", "bucket"), "content")).alias("other")
    leaders = members.join(weight, "content").groupBy("bucket").agg(central, other)
    return members, stored(leaders.select("bucket", F.array("central.content", "other.content").alias("leaders")), "bucket-leaders")


def leader_pairs(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Pairs (a, b, shared) of a text and a leader of one of its buckets; shared counts their common buckets.

    Pairs grow with the number of texts, not with the square of a bucket.
    """
    pairs = members.join(leaders, "bucket").select(F.col("content").alias("a"), F.explode(F.array_distinct("leaders")).alias("b"))
    return pairs.where("a != b").groupBy("a", "b").agg(F.count("*").alias("shared"))


def unsettled_texts(members: DataFrame, leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts (content, component) that share a bucket with one of another class, where neither of the two leads the bucket."""
    led = members.where("n > 2").join(leaders, "bucket").where(~F.array_contains("leaders", F.col("content")))
    led = led.join(groups.withColumnRenamed("node", "content"), "content", "left")
    led = stored(led.select("bucket", "content", F.coalesce("component", "content").alias("component")), "led-texts")
    mixed = led.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return led.join(mixed, "bucket", "left_semi").select("content", "component").distinct()


def rare_window_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b, shared) of ``texts`` (content, component, units) from different classes that share one of their rarest windows.

    A text of n windows has at most (1 - similarity) n that a similar text lacks. So two similar texts share one of that
    many and one more, taken in an order common to all texts: no similar pair is missing. With the rarest windows first,
    texts that have only a template in common do not meet.
    """
    units = texts.select("content", F.explode(F.array_distinct("units")).alias("unit"))
    common = units.groupBy("unit").agg(F.count("*").alias("n")).where("n > 1")
    ranked = units.join(common, "unit").groupBy("content").agg(F.sort_array(F.collect_list(F.struct("n", "unit"))).alias("ranked"))
    size = F.size("units")
    sizes = texts.select("content", "component", size.alias("size"), F.size(F.array_distinct("units")).alias("n_distinct"))
    # Windows of one text only come first in the order; they use up places and match nothing.
    places = (F.col("size") - F.floor(similarity * F.col("size")) + 1 - F.col("n_distinct") + F.size("ranked")).cast("int")
    rare = sizes.join(ranked, "content").withColumn("places", places).where("places > 0")
    rare = rare.select("content", "component", "size", F.size("ranked").alias("left"), F.posexplode(F.slice("ranked", F.lit(1), F.col("places"))).alias("at", "window"))
    rare = stored(rare.select("content", "component", "size", (F.col("left") - F.col("at")).alias("left"), "window.unit"), "rare-windows")
    a, b = (rare.select("unit", *[F.col(c).alias(f"{c}_{x}") for c in ("content", "component", "size", "left")]) for x in "ab")
    # From the first window that two similar texts share, both have enough windows left for all they share.
    enough = F.least("left_a", "left_b") * (1 + similarity) + 1e-6 >= similarity * (F.col("size_a") + F.col("size_b"))
    pairs = a.join(b, "unit").where((F.col("content_a") < F.col("content_b")) & (F.col("component_a") != F.col("component_b")) & enough)
    pairs = pairs.select(F.col("content_a").alias("a"), F.col("content_b").alias("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))


def _linked(pairs: DataFrame, windows: DataFrame, similarity: float, groups: DataFrame | None = None) -> DataFrame:
    """The components ``groups`` (node, component) after linking all similar ones of ``pairs`` (a, b, shared)."""

    def grown(links: DataFrame) -> DataFrame:
        return connected_components(links if groups is None else groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))

    # First each text's partner with which it shares most; the other pairs only where that has not joined the two.
    best = pairs.groupBy("a").agg(F.max(F.struct("shared", "b")).alias("best")).select("a", "best.b")
    groups = grown(stored(_similar(best.hint("merge"), windows, similarity), "links"))
    apart = pairs
    for side in ("a", "b"):
        apart = apart.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}")), side, "left")
    apart = apart.where(~F.coalesce(F.col("group_a") == F.col("group_b"), F.lit(False)))
    more = stored(_similar(apart.join(best, ["a", "b"], "left_anti"), windows, similarity), "more-links")
    return groups if more.isEmpty() else grown(more)


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: its key, ``content`` (hash of its words) and ``class_id``, the smallest key of its class.

    Texts with the same words are one text, whatever their number; null and empty texts are the same text too. Different
    texts share a class when links of ``similarity`` or more connect them. Two texts at the threshold miss all common
    buckets with a probability under 1e-5.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    sketches = add_computed(rows, "sketch", "content binary, bands array<bigint>", ["text"], _sketch)
    sketches = stored(sketches.select("key", "sketch.*"), "sketches")
    members, leaders = shared_buckets(sketches)
    pairs = stored(leader_pairs(members, leaders), "candidate-pairs")

    # Windows of the texts in question, read from one document each.
    asked = pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct()
    first = sketches.groupBy("content").agg(F.min("key").alias("key"))
    sources = stored(first.join(asked, "content", "left_semi"), "compared-texts")
    # What is compared grows with the corpus, so these joins move rows at every size instead of broadcasting.
    windows = add_computed(rows.join(sources.hint("merge"), "key"), "windows", "content binary, units array<int>", ["text"], _windows)
    windows = windows.where(F.col("content") == F.col("windows.content"))  # a repeated key may bring another text
    windows = stored(windows.select("windows.*"), "compared-windows")

    groups = _linked(pairs, windows, similarity)
    unsettled = stored(unsettled_texts(members, leaders, groups), "unsettled-texts")
    if not unsettled.isEmpty():
        rest = stored(rare_window_pairs(windows.join(unsettled, "content"), similarity), "rare-window-pairs")
        groups = _linked(rest, windows, similarity, groups)

    classes = first.join(groups.withColumnRenamed("node", "content"), "content", "left")
    classes = classes.select("content", "key", F.coalesce("component", "content").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("key").alias("class_id"))
    members = stored(classes.join(smallest, "component").select("content", "class_id"), "classes")
    return sketches.select(F.col("key").alias(key), "content").join(members, "content").select(key, "content", "class_id")


def keep_one_per_class(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each duplicate class, that with the smallest key, unchanged."""
    classes = duplicate_classes(docs, key, text, similarity).where(F.col(key).eqNullSafe(F.col("class_id")))
    kept = classes.groupBy(F.col(key).alias("kept"), F.col("content").alias("kept_content")).agg(F.count("*").alias("copies"))
    kept = stored(kept, "kept-documents")
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text"))
    rows = add_computed(rows, "id", "content binary", ["text"], lambda: lambda body: (content_hash(text_words(body)),))
    same = F.col("row")[key].eqNullSafe(F.col("kept")) & (F.col("id.content") == F.col("kept_content"))
    rows = rows.join(kept, same, "left_semi")
    if not kept.where("copies > 1").isEmpty():
        rows = rows.dropDuplicates(["row"])
    return rows.select("row.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate class of every document."""
    docs = read_table(spark, data_dir, "documents")
    return duplicate_classes(docs).select("doc_id", "class_id")
