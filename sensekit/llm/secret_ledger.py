"""Secret scanning with a ledger of text versions already scanned.

Every version of a text is addressed by the hash of its content. A ledger table remembers which content was scanned by
which rule version, and what was found. A run scans only pairs of content and rule version that the ledger lacks, once
for all paths that share the content, and joins the findings back to every path.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..session import output_path
from ..sources.tables import read_table
from .batches import add_computed
from .storage import stored


@dataclass(frozen=True)
class SecretRule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``min_length`` characters or more."""

    kind: str
    version: int
    pattern: str
    min_length: int
    group: int = 0
    ignore_case: bool = False

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        found = re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0)).finditer(text)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.min_length]


ASSIGNED = SecretRule(
    "assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, group=2, ignore_case=True
)
ACCESS_KEY = SecretRule("access", 1, r"AKIA[A-Z0-9]+", 18)
# Runs of 16 or more: the same matches as any run cut to its length, without stopping at every short one.
HEX_RUN = SecretRule("hex", 1, r"[0-9a-f]{16,}", 16)
RULES = (ASSIGNED, ACCESS_KEY, HEX_RUN)

LEDGER = "blob_id string, rule string, spans array<struct<start: int, end: int>>"


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger at ``path``, or None where none was written yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def address_versions(versions: DataFrame, text: str = "text", columns: list[str] | None = None) -> DataFrame:
    """The columns ``row`` (a struct of ``columns``), ``text`` (null: empty) and ``blob_id``, the hash of the text."""
    row = F.struct(*[F.col(f"`{c}`") for c in columns or versions.columns])
    rows = versions.select(row.alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    return rows.withColumn("blob_id", F.sha2("text", 256))


def scan_unseen(addressed: DataFrame, ledger_path: str, rules: tuple[SecretRule, ...] = RULES) -> None:
    """Scan every content and rule version that the ledger lacks, and append the results to it."""
    spark = addressed.sparkSession
    blobs = addressed.select("blob_id", "text").dropDuplicates(["blob_id"])
    wanted = F.array(*[F.lit(r.key) for r in rules])
    ledger = read_ledger(spark, ledger_path)
    if ledger is None:
        todo = blobs.withColumn("todo", wanted)
    else:
        seen = ledger.groupBy("blob_id").agg(F.collect_set("rule").alias("seen"))
        todo = blobs.join(seen, "blob_id", "left").withColumn("todo", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
        todo = todo.where(F.size("todo") > 0).select("blob_id", "text", "todo")

    def scan():
        by_key = {r.key: r for r in rules}
        return lambda text, keys: ([{"rule": k, "spans": [{"start": a, "end": b} for a, b in by_key[k].spans(text)]} for k in keys],)

    results = "results array<struct<rule: string, spans: array<struct<start: int, end: int>>>>"
    scanned = add_computed(todo, "found", results, ["text", "todo"], scan)
    scanned.select("blob_id", F.inline("found.results")).write.mode("append").parquet(ledger_path)


def current_findings(ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """One row per content with a finding under ``rules``: blob_id and spans, ordered by start and then by rule."""
    order = {r.key: (i, r.kind) for i, r in enumerate(rules)}
    ranks = F.create_map(*[F.lit(x) for key, (i, _) in order.items() for x in (key, i)])
    kinds = F.create_map(*[F.lit(x) for key, (_, kind) in order.items() for x in (key, kind)])
    hits = ledger.where(F.col("rule").isin(*order)).where(F.size("spans") > 0).select("blob_id", "rule", F.inline("spans"))
    span = F.struct("start", ranks[F.col("rule")].alias("rank"), "end", kinds[F.col("rule")].alias("kind"))
    # A set: a scan repeated by two runs at once counts once.
    return hits.groupBy("blob_id").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def find_secrets(versions: DataFrame, ledger_path: str, text: str = "text", rules: tuple[SecretRule, ...] = RULES, columns: list[str] | None = None) -> DataFrame:
    """``row`` (``columns`` of ``versions``, else all), ``blob_id`` and ``spans`` of every version; no span where nothing was found.

    A span holds start and end in code points (end exclusive), its rule's rank and its kind. Repeated rows stay
    repeated, a null text is an empty one, and an empty table gives no rows.
    """
    addressed = address_versions(versions, text, columns)
    scan_unseen(addressed, ledger_path, rules)
    findings = stored(current_findings(read_ledger(versions.sparkSession, ledger_path), rules), "secret-findings")
    joined = addressed.select("row", "blob_id").join(findings, "blob_id", "left")
    none = F.array().cast(findings.schema["spans"].dataType)
    return joined.select("row", "blob_id", F.coalesce("spans", none).alias("spans"))


def redact_secrets(docs: DataFrame, ledger_path: str, text: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[kind]``; overlapping spans are replaced as one.

    Documents without secrets are unchanged, null texts stay null. ``n_chars``, where present, follows the new text.
    """
    found = find_secrets(docs, ledger_path, text, rules)

    def redact():
        def one(body: str | None, spans: list[dict]) -> tuple:
            if not spans:
                return (body,)
            parts, at = [], 0
            for s in spans:
                if s["start"] >= at:
                    parts += [body[at : s["start"]], f"[{s['kind']}]"]
                at = max(at, s["end"])
            return ("".join([*parts, body[at:]]),)

        return one

    flat = found.select("row", "spans", F.col("row")[text].alias("body"))
    clean = add_computed(flat.select("row", "body", "spans"), "clean", "text string", ["body", "spans"], redact)
    new = F.col("clean.text")
    values = {c: F.col("row")[c] for c in docs.columns} | {text: new}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.when(F.size("spans") > 0, F.length(new).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return clean.select(*[v.alias(c) for c, v in values.items()])


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document; the ledger stays in the output folder of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    found = find_secrets(docs, output_path(spark, data_dir, "secret_ledger"), columns=["doc_id"])
    counts = [count_kind(F.col("spans"), r.kind).alias(f"n_{r.kind}") for r in RULES]
    joined = spans_text(F.col("spans"))
    return found.select("row.doc_id", *counts, F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans"))
