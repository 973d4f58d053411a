"""Document quality from rules judged together with the document's host.

Every document is measured by a few rules. Failures are counted per host, the hosts' failure rates are shrunk
towards what is usual over all hosts, and the hosts' verdicts go back to the documents: on a host that breaks a rule
more often than usual that rule's limit is tighter, on one that breaks it less often it is wider. Hosts that do not
differ beyond chance all have the plain limits. All of it is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
HOST_RULES = ("symbols", "dup_lines", "word_length")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; a document beyond one of them breaks it."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    min_mean_word: float = 1.5
    max_mean_word: float = 60.0
    max_leeway: float = 2.0  # a host's record widens or tightens its limits by at most this factor


def _covered(starts: Column, width: int) -> Column:
    """How many positions the windows of ``width`` at the sorted ``starts`` cover together."""
    nexts = F.slice(starts, F.lit(2), F.size(starts))
    gaps = F.zip_with(starts, nexts, lambda a, b: F.coalesce(F.least(b - a, F.lit(width)), F.lit(width)))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns ``row`` (a struct of all columns of ``docs``) and ``MEASURES`` (long), one row per document.

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
    ``n_lines`` counts lines with a word, ``n_dup_lines`` those that equal an earlier one, ``n_repeat_words`` the words
    inside three-word windows that occur twice or more in the text (windows are compared by 64-bit hashes). A null
    text is an empty one: all measures are 0.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = rows.select(
        "row",
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        F.array_remove(F.split("text", r"[ \t-\r]+"), "").alias("words"),
    )
    n = F.size("words")
    rows = rows.select(
        "row", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.when(
            n > 2,
            F.zip_with(
                F.zip_with(F.slice("words", F.lit(1), n - 2), F.slice("words", F.lit(2), n - 2), lambda a, b: F.xxhash64(a, b)),
                F.slice("words", F.lit(3), n - 2),
                lambda ab, c: F.xxhash64(ab, c),
            ),
        ).alias("windows"),
    )
    # Only texts with a repeated window have their windows sorted to find the positions.
    rows = rows.select(
        "*",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("ranked"),
    )
    twins = F.zip_with(
        "ranked", F.slice("ranked", F.lit(2), F.size("ranked")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
    )
    rows = rows.select(
        "*", F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull())))).alias("starts")
    )
    rows = rows.withColumn("n_repeat_words", F.coalesce(_covered(F.col("starts"), 3), F.lit(0).cast("long")))
    return rows.select("row", *MEASURES)


def _excess(rules: QualityRules) -> dict[str, Column]:
    """How many times its limit a document reaches, per rule; above 1 the rule is broken. Texts without words reach 0."""
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    mean = F.col("word_chars") / words
    return {
        "symbols": F.col("n_symbols") / (rules.max_symbols_per_word * words),
        "dup_lines": F.col("n_dup_lines") / (rules.max_dup_line_share * lines),
        "word_length": F.greatest(F.try_divide(F.lit(rules.min_mean_word), mean), mean / rules.max_mean_word),
    }


def host_rates(measured: DataFrame, host: Column, rules: QualityRules = QualityRules()) -> DataFrame:
    """Per host: n_documents and, for each rule in ``HOST_RULES``, its failure rate and its leeway.

    ``{rule}_rate`` is shrunk by a beta prior, fitted to the hosts' raw rates by the method of moments after taking off
    the spread that chance alone gives. A host with few documents is drawn towards the mean of all hosts, one with many
    keeps its own rate; when hosts differ no more than by chance, all have the mean. ``{rule}_leeway`` is that mean over
    the host's rate, within ``max_leeway`` either way. Documents without a host form one host of their own.
    """
    failed = [F.sum((excess > 1).cast("long")).alias(rule) for rule, excess in _excess(rules).items()]
    hosts = stored(measured.groupBy(host.alias("host")).agg(F.count("*").alias("n_documents"), *failed), "host-failures")
    raw = {rule: F.col(rule) / F.col("n_documents") for rule in HOST_RULES}
    moments = [f(raw[rule]).alias(f"{name}_{rule}") for rule in HOST_RULES for name, f in (("mean", F.avg), ("var", F.var_pop))]
    prior = hosts.agg(F.avg(1 / F.col("n_documents")).alias("chance"), *moments).first()
    columns = []
    for rule in HOST_RULES:
        mean = prior[f"mean_{rule}"] or 0.0
        var = (prior[f"var_{rule}"] or 0.0) - mean * (1 - mean) * (prior["chance"] or 0.0)
        rate = F.lit(float(mean))
        if var > 0:
            strength = max(mean * (1 - mean) / var - 1, 0.0)
            rate = (F.col(rule) + mean * strength) / (F.col("n_documents") + strength)
        ratio = F.coalesce(F.try_divide(F.lit(float(mean)), rate), F.lit(rules.max_leeway if mean else 1.0))
        leeway = F.greatest(F.least(ratio, F.lit(rules.max_leeway)), F.lit(1 / rules.max_leeway))
        columns += [rate.alias(f"{rule}_rate"), leeway.alias(f"{rule}_leeway")]
    return hosts.select("host", "n_documents", *columns)


def judge_documents(measured: DataFrame, host: str = "source", rules: QualityRules = QualityRules()) -> DataFrame:
    """``measured`` (from ``measure_texts``) plus base_failed and kept.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in repeated windows.
    ``kept``: not base_failed, and within every rule's limit times the host's leeway.
    """
    of_host = F.col("row")[host]
    verdicts = host_rates(measured, of_host, rules).select("host", *[f"{rule}_leeway" for rule in HOST_RULES])
    joined = measured.join(verdicts, of_host.eqNullSafe(F.col("host")), "left")
    base = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    broken = [excess > F.coalesce(f"{rule}_leeway", F.lit(1.0)) for rule, excess in _excess(rules).items()]
    # One array instead of a chain of ORs: a filter on ``kept`` then stays above the join as a whole. Parts of it pushed
    # below would spell out the measures' expressions again wherever they are used.
    rejected = F.array_contains(F.array(base, *broken), True)
    return joined.select("row", *MEASURES, base.alias("base_failed"), (~rejected).alias("kept"))


def drop_poor_documents(docs: DataFrame, host: str = "source", text: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, unchanged.

    Texts are read twice, and never written: the hosts' rates need only the cheap measures.
    """
    return judge_documents(measure_texts(docs, text), host, rules).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    measured = measure_texts(docs).withColumn("row", F.struct("row.doc_id", "row.source"))
    judged = judge_documents(stored(measured, "measured-texts"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
