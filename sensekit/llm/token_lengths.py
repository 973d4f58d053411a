"""How many tokens documents have, and what every context limit would keep of them.

Documents are aggregated to an exact histogram of their encoded lengths. Suffix sums over the histogram answer, for every
limit, how many documents are longer, how many tokens survive truncation and which quantile the limit is.
"""

from __future__ import annotations

import base64
import re

import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import add_computed
from .storage import stored
from .tokenizer_files import broadcast_file, tokenizer_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHOLE = r"(?s:.+)"
# Runs of white space that are too long for the pattern's look-ahead.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{4096,}")
BLOCK = 1024  # lengths summed together before their blocks are


def text_length(text: str, encoding: tiktoken.Encoding, whole: tiktoken.Encoding) -> int:
    """The number of tokens of ``text``; ``whole`` has the same ranks as ``encoding`` and never splits.

    The pattern takes a run of white space as one piece, but leaves its last character to a word that follows. Long runs are cut
    out in just that way.
    """
    n = start = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        n += len(encoding.encode_ordinary(text[start : run.start()])) + len(whole.encode_ordinary(text[run.start() : end]))
        start = end
    return n + len(encoding.encode_ordinary(text[start:]))


def count_tokens(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` plus the struct ``tokens`` with n, the number of tokens; null and empty texts have none.

    An input column named ``tokens`` is replaced.
    """
    ranks = broadcast_file(docs.sparkSession, ranks_path)

    def setup():
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        encoding, whole = (tiktoken.Encoding(name, pat_str=name, mergeable_ranks=table, special_tokens={}) for name in (PATTERN, WHOLE))
        return lambda body: (text_length(body or "", encoding, whole),)

    return add_computed(docs.drop("tokens"), "tokens", "n bigint", [text], setup)


def length_histogram(counted: DataFrame) -> DataFrame:
    """Documents per exact length: n_tokens and n_documents."""
    return counted.groupBy(F.col("tokens.n").alias("n_tokens")).agg(F.count("*").alias("n_documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What every context limit keeps, one row per length that occurs.

    ``n_documents`` have exactly that length and ``n_longer`` more; ``kept_tokens`` are left when all documents are cut to the
    limit, of which ``whole_tokens`` are in documents that fit, ``lost_tokens`` are cut off; ``quantile`` is the share of
    documents that fit. Between two rows the answers for the lower one hold, with ``n_longer`` more tokens kept
    for each step. Lengths are summed within blocks and blocks among each other, so no task sorts all lengths.
    """
    rows = stored(histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "length-histogram")
    tokens = F.col("n_tokens") * F.col("n_documents")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("block").agg(F.sum("n_documents").alias("docs"), F.sum(tokens).alias("toks"))
    totals = blocks.agg(F.sum("docs").alias("docs"), F.sum("toks").alias("toks")).first()
    blocks = blocks.select("block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(c) for c in ("docs", "toks")])
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*",
        F.coalesce(F.sum("n_documents").over(longer), F.lit(0)).alias("docs_in_block"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("toks_in_block"),
    ).join(blocks, "block")
    n_longer, above = F.col("docs") + F.col("docs_in_block"), F.col("toks") + F.col("toks_in_block")
    kept = F.lit(totals.toks) - above + F.col("n_tokens") * n_longer
    return rows.select(
        F.col("n_tokens").alias("context_limit"), "n_documents", n_longer.alias("n_longer"),
        (F.lit(totals.toks) - above).alias("whole_tokens"), kept.alias("kept_tokens"), (F.lit(totals.toks) - kept).alias("lost_tokens"),
        (1 - n_longer / F.lit(totals.docs)).alias("quantile"),
    )


def kept_at(limits: DataFrame, context_limit: int) -> int:
    """Tokens left when all documents are cut to any ``context_limit``, read from ``context_limits``."""
    below = limits.where(F.col("context_limit") <= context_limit).agg(F.max(F.struct("context_limit", "kept_tokens", "n_longer")).alias("row")).first().row
    if below is None:  # shorter than every document
        return context_limit * (limits.agg(F.sum("n_documents")).first()[0] or 0)
    return below.kept_tokens + (context_limit - below.context_limit) * below.n_longer


def length_quantile(limits: DataFrame, share: float) -> int | None:
    """The smallest length that ``share`` of all documents do not exceed."""
    return limits.where(F.col("quantile") >= share - 1e-12).agg(F.min("context_limit")).first()[0]


def corpus_context_limits(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Context limits for all of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return context_limits(length_histogram(count_tokens(docs, ranks_path or tokenizer_path("byte_bpe_50k.tiktoken"))))
