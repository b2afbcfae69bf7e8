"""Secret scans over a ledger of text versions.

Every text is addressed by its SHA-256. The ledger records which text has been scanned under which
version of the rules and what was found, so a text is scanned once however many documents or
deliveries hold it, and again only when the rules change. Findings are joined back to all documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from velostar.plans.storage import new_version, write_table

RULES_VERSION = "2"
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
FINDINGS = "array<struct<kind:string,start:int,end:int>>"
LEDGER_DDL = f"sha256 string, rules string, findings {FINDINGS}"


def pattern_rule(pattern: str, hint: str = "") -> Callable[[str], list[tuple[int, int]]]:
    """Spans of a pattern; texts without the hint, a string every match holds, are skipped fast."""
    compiled = re.compile(pattern)
    return lambda text: [m.span() for m in compiled.finditer(text)] if hint in text else []


def assignments(text: str) -> list[tuple[int, int]]:
    """Values of 12 or more characters assigned to a name such as password or api_key."""
    lower = text.lower()
    if not any(word in lower for word in ASSIGN_WORDS):
        return []
    return [m.span() for m in ASSIGN.finditer(text) if len(m[1]) >= 12]


#: In the order in which findings that start at the same place are listed.
RULES: dict[str, Callable[[str], list[tuple[int, int]]]] = {
    "assign": assignments,
    "access": pattern_rule(r"AKIA[A-Z0-9]{14,}", "AKIA"),
    "hex": pattern_rule(r"[0-9a-f]{16,}"),
    "private_key": pattern_rule(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", "PRIVATE KEY"),
    "web_token": pattern_rule(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", "eyJ"),
    "url_login": pattern_rule(r"://[^\s/:@]+:[^\s/:@]+@", "://"),
}


def scan_text(text: str) -> list[tuple[str, int, int]]:
    """All findings of a text as (kind, start, end) in code points, the end exclusive."""
    order = {kind: n for n, kind in enumerate(RULES)}
    found = [(kind, *span) for kind, rule in RULES.items() for span in rule(text)]
    return sorted(found, key=lambda f: (f[1], order[f[0]]))


def text_sha256() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


class BlobLedger:
    """The texts scanned so far, as Parquet folders below ``path``; each scan adds one.

    A ledger that is opened on the folder of an earlier one goes on from there. ``rules`` names the version
    of the rules: texts that were scanned under another one only are scanned again.
    """

    def __init__(self, spark: SparkSession, path: str, rules: str = RULES_VERSION):
        self.spark, self.path, self.rules = spark, path.rstrip("/"), rules

    def entries(self) -> DataFrame:
        """What is known under the present rules: sha256 and findings, one row per text."""
        try:
            scans = self.spark.read.schema(LEDGER_DDL).parquet(f"{self.path}/scan-*")
        except AnalysisException:
            return self.spark.createDataFrame([], LEDGER_DDL)
        return scans.where(F.col("rules") == self.rules)

    def scan(self, docs: DataFrame) -> None:
        """Scan the texts of ``docs`` (doc_id, text) that the ledger doesn't know under these rules.

        One document stands for all with the same text, so only its row is scanned.
        """
        rules = self.rules

        def scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                findings = [[{"kind": k, "start": a, "end": b} for k, a, b in scan_text(text)] for text in batch["text"]]
                yield pd.DataFrame({"sha256": batch["sha256"], "rules": rules, "findings": findings})

        texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("id"), text_sha256().alias("sha256"), F.coalesce("text", F.lit("")).alias("text"))
        unseen = texts.groupBy("sha256").agg(F.min("id").alias("id")).join(self.entries().select("sha256"), "sha256", "left_anti")
        found = texts.join(unseen, ["id", "sha256"], "left_semi").select("sha256", "text").mapInPandas(scan_batches, LEDGER_DDL)
        # Rows that repeat an id and a text are scanned each, and recorded once.
        write_table(found.groupBy("sha256", "rules").agg(F.first("findings").alias("findings")), f"{self.path}/scan-{new_version()}")


def findings_by_document(docs: DataFrame, ledger: BlobLedger) -> DataFrame:
    """Every row of ``docs`` by doc_id, with its text's sha256 and ``findings`` (kind, start, end).

    A null text counts as empty and has no findings. All texts must have been scanned. Other columns
    of ``docs`` are ignored.
    """
    known = ledger.entries().where(F.size("findings") > 0).select("sha256", "findings")
    found = docs.select("doc_id", text_sha256().alias("sha256")).join(known, "sha256", "left")
    return found.select("doc_id", "sha256", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def span_list(findings: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
