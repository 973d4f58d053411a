"""How far the sources of a language differ in the words they use.

Every (language, source) group gives each term of the language a smoothed share. Two reports come from the shares: how far each
two sources of a language lie apart over all terms, and which terms a source overuses most, compared with its language.

The top terms need no sort of all terms. A term can only be outranked the more, the more others are at least as frequent in the
group, at most as frequent in the language and earlier in UTF-8 order: these dominate it. Partitions keep the terms that
fewer than k others dominate (a k-skyband), the bands of all partitions are merged, and only what is left is ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import map_rows
from .storage import stored

MIN_DOCUMENTS = 30  # documents of its language that must hold a term
TOP_TERMS = 50
SMOOTHING = 5
# Letters stay (A-Z in lower case), all other ASCII becomes a space; bytes of other characters are part of terms.
FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
HELD_TERMS = 500_000  # counts that a task holds before it passes them on
BUCKETS = 16
BLOCK = 512
CELLS = 1 << 20


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and n_docs; each group also has one row without a term.

    Null texts have no terms; null languages and sources count as empty strings.
    """
    group = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen: defaultdict[tuple, Counter] = defaultdict(Counter)
        docs_with: defaultdict[tuple, Counter] = defaultdict(Counter)

        def drain():
            for key, terms in seen.items():
                yield *key, None, 0, 0
                with_term = docs_with[key]
                for term, n in terms.items():
                    yield *key, term, n, with_term[term]
            seen.clear()
            docs_with.clear()

        added = 0
        for lang, source, text in rows:
            terms = (text or b"").translate(FOLD).split()
            held = seen[lang, source]
            added -= len(held)
            held.update(terms)
            docs_with[lang, source].update(set(terms))
            added += len(held)
            if added > HELD_TERMS:
                yield from drain()
                added = 0
        yield from drain()

    parts = map_rows(docs.select(*group, F.col("text").cast("binary")), "lang string, source string, term binary, n bigint, n_docs bigint", count, 4096)
    return parts.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(count: str, total: str) -> F.Column:
    """The smoothed share of a term in whole billionths, plus one; exact at any size."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10,0)) * ({count} + {SMOOTHING})) div ({total} + {SMOOTHING} * n_terms)")


def in_skyband(n: np.ndarray, lang_n: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """Which terms fewer than ``k`` others dominate: n at least as high, lang_n at most as high, name earlier."""
    order = np.lexsort((name, lang_n, -n))
    lang_n, name = lang_n[order], name[order]
    kept = np.zeros(0, np.int64)
    for start in range(0, len(order), BLOCK):
        block = np.arange(start, min(start + BLOCK, len(order)))
        # Terms that fell out earlier need not be asked: whoever they dominate has k dominators among those kept.
        rivals = np.concatenate([kept, block])
        beats = (lang_n[rivals] <= lang_n[block, None]) & (name[rivals] < name[block, None]) & (rivals < block[:, None])
        kept = np.concatenate([kept, block[beats.sum(1) < k]])
    mask = np.zeros(len(order), bool)
    mask[order[kept]] = True
    return mask


def skyband(terms: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k-skyband of each group of ``terms`` (term, n, lang_n) with equal ``keys``."""

    def band(table: pa.Table) -> pa.Table:
        n, lang_n = (table.column(c).to_numpy() for c in ("n", "lang_n"))
        name = pc.rank(table.column("term").cast(pa.binary()).combine_chunks(), tiebreaker="first").to_numpy()
        return table.filter(pa.array(in_skyband(n, lang_n, name, k)))

    return terms.groupBy(*keys).applyInArrow(band, terms.schema)


def top_terms(terms: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` terms of each (lang, source) whose share exceeds the language's by most."""
    terms = terms.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(BUCKETS)))
    left = skyband(skyband(terms, ["lang", "source", "bucket"], k), ["lang", "source"], k)
    value = share("n", "total") - share("lang_n", "lang_total")
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rows = left.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value")).where("value > 0")
    return rows.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two sources of a language, the sum of the differences between their shares of all terms.

    The terms are dealt over tasks; each adds up its own terms for all sources at once and passes on one sum per pair. The list
    of groups goes to every task: the result has a row for each two sources, so the list is small beside it.
    """
    numbered = groups.withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    absent: defaultdict[str, list[int]] = defaultdict(list)  # per language, each source's share of a term it lacks
    rows = numbered.withColumn("absent", F.when(F.col("n_terms") > 0, share("0", "total")).otherwise(0))
    for row in rows.select("lang", "absent").orderBy("lang", "at").collect():
        absent[row.lang].append(row.absent)
    shares = terms.withColumn("share", share("n", "total")).join(numbered.select("lang", "source", "at"), ["lang", "source"])
    dealt = shares.select("lang", "term", "at", "share").repartition("lang", "term").sortWithinPartitions("lang", "term")

    def add_up(rows: Iterator[tuple]) -> Iterator[tuple]:
        lang, last, term, held = None, None, -1, []
        sums = np.zeros((0, 0), np.int64)

        def add():
            table = np.tile(np.array(absent[lang], np.int64), (term + 1, 1))
            where = np.array(held, np.int64)
            table[where[:, 0], where[:, 1]] = where[:, 2]
            for a in range(len(sums)):
                sums[a] += np.abs(table - table[:, a : a + 1]).sum(0)

        def drain():
            for a, b in zip(*np.nonzero(sums)):
                yield lang, int(a), int(b), int(sums[a, b])

        for row_lang, name, at, value in rows:
            if (row_lang, name) != (lang, last):
                if held and (row_lang != lang or (term + 1) * len(sums) >= CELLS):
                    add()
                    term, held = -1, []
                if row_lang != lang:
                    yield from drain()
                    sums = np.zeros((len(absent[row_lang]),) * 2, np.int64)
                lang, last, term = row_lang, name, term + 1
            held.append((term, at, value))
        if held:
            add()
        yield from drain()

    sums = map_rows(dealt, "lang string, a int, b int, value bigint", add_up, 4096).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    one, other = numbered.select("lang", "source", F.col("at").alias("a")), numbered.select("lang", F.col("source").alias("item"), F.col("at").alias("b"))
    pairs = one.join(other, "lang").where("a != b").join(sums, ["lang", "a", "b"], "left")
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).withColumn("rank", F.row_number().over(ranks))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Distances between the sources of each language (part ``pair``) and the top terms of each source (part ``term``).

    Reads the columns text, lang and source. Only terms in at least ``min_documents`` documents of a language take part; all
    arithmetic is in whole numbers. An empty table gives no rows; a language's only source has no pairs.
    """
    counts = stored(count_terms(docs), "term-counts")
    common = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("docs"))
    common = common.where(F.col("docs") >= min_documents).drop("docs")
    terms = stored(counts.drop("n_docs").join(common, ["lang", "term"]), "common-terms")
    # Each common term of a language counts once for it, whichever sources have it.
    langs = terms.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = stored(groups, "source-groups")
    terms = terms.join(groups, ["lang", "source"])
    return source_distances(terms, groups).unionByName(top_terms(terms))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all of ``documents``."""
    return audit_sources(read_table(spark, data_dir, "documents"))
