"""Secrets in every version of every file, scanning each distinct content once.

A ledger holds one row per scan of a blob (a distinct text, named by its SHA-256): the
rules applied and what they found. A run scans only blobs, or rules for a blob, that
the ledger lacks, and joins the findings back to every path that holds the blob.

- Null text is an empty text, without findings. A null path is a path like any other.
- Repeated rows each get their findings; an empty table gives no rows.
- Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapcast.operators.stored import add_rows, open_table

LEDGER = "blob string, rules array<string>, findings array<struct<start:int, rank:int, end:int, kind:string>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost non-overlapping matches of ``pattern`` whose ``group``
    has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Changes with anything that changes what the rule finds."""
        text = f"{self.pattern}\n{self.group}\n{self.least}"
        return f"{self.kind}:{hashlib.sha256(text.encode()).hexdigest()[:12]}"


KEY_OPENS = r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
KEY_CLOSES = r"-----END [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
#: Anything before the next mark. Possessive loops don't recurse, however long the text is.
KEY_BODY = r"(?:(?!-----(?:BEGIN|END) )[\s\S])*+"
#: What stands between the lines of a key, also one that is quoted, escaped or in a comment.
KEY_GAP = r"""(?:\\+[nr]|[\s"'>#*|,+])++"""
KEY_LAST = KEY_GAP + r"""(?:[A-Za-z0-9+/]*[0-9+/=][A-Za-z0-9+/=]*+(?![^\s"'\\,])|[A-Za-z]++(?=[\x20\t"',\\]*(?:[\r\n]|\z)))"""
#: The lines of a key without an end mark: headers, lines of base64, and a shorter last one.
KEY_LINES = (f"(?:{KEY_GAP}" + r"[A-Z][A-Za-z-]*+:\x20[^\r\n\\]*+)*+" + f"(?:(?:{KEY_GAP}" + r"[A-Za-z0-9+/=]{16,}+)++" + f"(?:{KEY_LAST})?|{KEY_LAST})")

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", KEY_OPENS + "(?:" + KEY_BODY + KEY_CLOSES + "|" + KEY_LINES + ")?"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
)


def rule_matches(text: Column, rule: Rule, rank: int) -> Column:
    """Array of (start, rank, end, kind) of a rule's matches, in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    hits = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
    )
    none = F.array().cast("array<struct<start:int, rank:int, end:int, kind:string>>")

    def step(state: Column, hit: Column) -> Column:
        start = state["at"] + hit["before"]
        end = start + F.coalesce(F.length(hit["hit"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                 F.lit(rule.kind).alias("kind")))
        kept = F.when(F.length(hit["value"]) >= rule.least, F.concat(state["found"], found))
        return F.struct(end.alias("at"), F.coalesce(kept, state["found"]).alias("found"))

    walked = F.aggregate(hits, F.struct(F.lit(0).alias("at"), none.alias("found")), step)
    return F.when(text.rlike(rule.pattern), walked["found"]).otherwise(none)


def _blobs(versions: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return versions.select(F.struct("path").alias("_path"), text.alias("_text"), F.sha2(text, 256).alias("blob"))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the blobs of ``versions`` (path, text) and rules that ``ledger`` lacks."""
    wanted = F.array(*[F.lit(r.version) for r in rules])
    held = _blobs(versions)
    todo = held.groupBy("blob").agg(F.min("_path").alias("_path"))  # texts move once, for one path of each
    if ledger is None:
        todo = todo.withColumn("rules", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("_seen"))
        todo = todo.join(seen, "blob", "left").select(
            "blob", "_path", F.array_except(wanted, F.coalesce("_seen", F.array().cast("array<string>"))).alias("rules")
        ).where(F.size("rules") > 0)
    texts = held.join(todo, ["_path", "blob"])
    none = F.array().cast("array<struct<start:int, rank:int, end:int, kind:string>>")
    found = [F.when(F.array_contains("rules", r.version), rule_matches(F.col("_text"), r, k)).otherwise(none)
             for k, r in enumerate(rules)]
    scanned = texts.select("blob", "rules", F.array_sort(F.concat(*found)).alias("findings"))
    return scanned.dropDuplicates(["blob"])  # a path may hold the same text twice


def findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(path, blob, findings) for every row of ``versions``, by the rules as they are now."""
    kept = ledger.where(F.size("findings") > 0).select("blob", F.explode("rules").alias("_rule"), "findings")
    kept = kept.where(F.col("_rule").isin([r.version for r in rules]))
    kept = kept.withColumn("findings", F.filter("findings", lambda f: f["kind"] == F.split_part("_rule", F.lit(":"), F.lit(1))))
    kept = kept.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("findings"))).alias("findings"))
    out = _blobs(versions).drop("_text").join(kept, "blob", "left")
    none = F.array().cast("array<struct<start:int, rank:int, end:int, kind:string>>")
    return out.select(F.col("_path.path").alias("path"), "blob", F.coalesce("findings", none).alias("findings"))


def scan_stored(versions: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``findings`` of every row of ``versions``, by the ledger stored at ``path``.

    What the ledger lacks is scanned and added first, all at once: a run that stops before that
    leaves it as it was, and the next run scans only blobs and rules that no earlier one did.
    """
    spark = versions.sparkSession
    add_rows(scan_unseen(versions, open_table(spark, path), rules), path)
    return findings(versions, open_table(spark, path), rules)


def span_list(found: Column) -> Column:
    """``kind:start:end`` of findings, by start and then rule order, joined by commas."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch covered by findings replaced by ``mark``."""

    def step(state: Column, f: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, f["start"] - state["at"])
        return F.when(f["start"] >= state["at"], F.struct(f["end"].alias("at"), F.concat(state["out"], gap, F.lit(mark)).alias("out"))).otherwise(
            F.struct(F.greatest(state["at"], f["end"]).alias("at"), state["out"].alias("out")))

    walked = F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    return F.concat(walked["out"], F.substring(text, walked["at"] + 1, F.length(text)))
