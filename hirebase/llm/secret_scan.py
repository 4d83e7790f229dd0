"""Secrets in texts, found once per distinct content and rule.

Every version of every path is addressed by the digest of its content.  A
ledger keeps, for each content and each version of a rule, what the rule found.
A scan looks only at pairs of content and rule version that the ledger lacks,
adds them, and joins the findings back to all paths with that content.  Each
ledger row is true by itself, so a scan that was stopped half-way leaves a
ledger that the next one completes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebase.config import workspace
from hirebase.llm.common import whole_text
from hirebase.sources.fs import exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


# A private key runs from its first line to its last.  Where the last line is missing, the key is what looks like one:
# header lines, then base64 in lines of at least 24 characters and a shorter one that nothing follows on its line.
# Line breaks can be escaped, and lines quoted or indented.
KEY_NAME = r"[A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
KEY_TO_LAST_LINE = r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END " + KEY_NAME
KEY_GAP = r"""(?:\\[nrt]|[\s"'>#*|,+/\\])*+"""
KEY_BODY = (rf"(?:(?:{KEY_GAP}[A-Za-z][A-Za-z0-9-]{{0,40}}:\x20[^\r\n\\]*+)*+(?:{KEY_GAP}[A-Za-z0-9+/=]{{24,}}+)++)?+"
            rf"(?:{KEY_GAP}[A-Za-z0-9+/=]{{1,23}}+(?=[\x20\t\"',]*+(?:[\r\n\\]|\z))){{0,2}}+")

RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", rf"-----BEGIN {KEY_NAME}(?:{KEY_TO_LAST_LINE}|{KEY_BODY})", version=2),
)
LEDGER = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"


def spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive) in characters of every match, left to right.

    Positions come from the lengths of the matches and of the text between them.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group)),
                         lambda match, secret: F.struct(F.length(match).alias("n"), F.length(secret).alias("secret")))
    steps = F.zip_with(between, matches, lambda gap, match: F.struct(
        gap.alias("gap"), match["n"].alias("n"), match["secret"].alias("secret")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))
    found = F.aggregate(steps, empty, lambda state, step: F.struct(
        (state["at"] + step["gap"] + F.coalesce(step["n"], F.lit(0))).alias("at"),
        F.when(step["secret"] >= rule.least, F.array_append(state["found"], F.struct(
            (state["at"] + step["gap"]).alias("start"), (state["at"] + step["gap"] + step["n"]).alias("end"))))
        .otherwise(state["found"]).alias("found")), lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def scan(versions: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` (any columns beside ``text``) with ``secrets``: an array of ``start, kind, end``, by start.

    ``ledger`` is the folder of findings from earlier scans, which this one adds
    to; without one, a new folder under the shared checkpoint folder is used.  A
    NULL text is empty and has no secrets; repeated rows get the same findings
    each.  Input columns named ``secrets`` or ``_blob`` are replaced.  Secrets at
    the same start follow the order of ``rules``.
    """
    spark = versions.sparkSession
    ledger = ledger or workspace(spark, "secret-ledger")
    versions = versions.drop("secrets").withColumn("_blob", F.sha2(whole_text(), 256))
    blobs = versions.select(F.col("_blob").alias("blob"), whole_text().alias("text")).distinct()
    unseen = [F.lit(True)] * len(rules)
    if exists(spark, ledger):
        scanned = (spark.read.schema(LEDGER).parquet(ledger).groupBy("blob")
                   .agg(F.collect_set(F.struct("kind", "version")).alias("seen")))
        blobs = blobs.join(scanned, "blob", "left")
        unseen = [~F.coalesce(F.array_contains("seen", F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))),
                              F.lit(False)) for r in rules]
    results = [F.when(new, F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                                    spans(F.col("text"), r).alias("spans"))) for r, new in zip(rules, unseen, strict=True)]
    # The outer form adds no filter on the results, for which every path's text would be scanned a first time.
    (blobs.select("blob", F.array_compact(F.array(*results)).alias("results"))
     .select("blob", F.inline_outer("results")).where("kind is not null").write.mode("append").parquet(ledger))

    current = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    order = F.array(*(F.lit(r.kind) for r in rules))
    findings = (spark.read.schema(LEDGER).parquet(ledger).where(F.size("spans") > 0)
                .where(F.array_contains(current, F.struct("kind", "version"))).select("blob", "kind", F.inline("spans"))
                .groupBy(F.col("blob").alias("_found_in")).agg(F.array_sort(F.collect_set(F.struct(
                    "start", F.array_position(order, F.col("kind")).alias("rank"), "kind", "end"))).alias("_found")))
    secrets = F.transform(F.coalesce("_found", F.array().cast(findings.schema["_found"].dataType)),
                          lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return (versions.join(findings, F.col("_blob") == F.col("_found_in"), "left")
            .withColumn("secrets", secrets).drop("_blob", "_found_in", "_found"))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch that ``secrets`` covers replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    return F.aggregate(secrets, start, lambda state, s: F.struct(
        F.greatest(state["at"], s["end"]).alias("at"),
        F.when(s["start"] >= state["at"], F.concat(
            state["done"], F.substr(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark)))
        .otherwise(state["done"]).alias("done")),
        lambda state: F.concat(state["done"], F.substr(text, state["at"] + 1)))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by a mark and ``n_chars``, if there is one, brought up to date.

    No row is dropped, repeated ones included, and all other columns stay as they
    are, whatever their names.  A NULL text stays NULL; an empty table stays empty.
    """
    found = F.size("secrets") > 0
    # The row travels as one value, so that no column of it meets one of the scan's.
    scanned = scan(docs.select("text", F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))).withColumn(
        "text", F.when(found, redacted(F.col("text"), F.col("secrets"))).otherwise(F.col("text")))
    renewed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        renewed["n_chars"] = F.when(found, F.length("text").cast("long")).otherwise(F.col("row")["n_chars"])
    return scanned.select(*((renewed[name] if name in renewed else F.col("row")[name]).alias(name) for name in docs.columns))
