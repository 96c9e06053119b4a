"""Secrets against Python's own regular expressions, and the ledger that lasts between runs.

All credentials here are made up for these tests.
"""

from __future__ import annotations

import random
import re

from snapcast.llm import secret_scan
from snapcast.operators.stored import open_table

PIECES = ["password", "Secret", "api_key", "token", '"', "'", " ", "=", ": ", "abc123", "x/y+z=", "AKIA", "ABCD1234EFGH5678", "AKIA" + "Z9" * 8,
          "0123456789abcdef", "deadbeef", "\n", "é", "\U0001f600", "ghp_" + "a1" * 18, "https://", "me", ":", "pw", "@host", "eyJh.eyJi.c-d"]
PLAIN = [r for r in secret_scan.RULES if r.kind != "private_key"]


def by_hand(text):
    found = []
    for rank, rule in enumerate(PLAIN):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m.group(rule.group)) >= rule.least:
                found.append((m.start(), rank, m.end(), rule.kind))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def spans(scanned):
    return {r.path: r.spans for r in scanned.select("path", secret_scan.span_list(scanned["findings"]).alias("spans")).collect()}


def test_second_run_scans_only_what_is_new(spark, tmp_path):
    rng, path = random.Random(7), str(tmp_path / "ledger")
    texts = [None, "", *["".join(rng.choices(PIECES, k=rng.randrange(1, 40))) for _ in range(400)]]
    first = spark.createDataFrame(list(enumerate(texts[:300])), "path long, text string")
    both = spark.createDataFrame([*enumerate(texts), (900, texts[5])], "path long, text string")
    rules = tuple(PLAIN)

    assert spans(secret_scan.scan_stored(first, path, rules[:2])) == {
        k: ",".join(s for s in by_hand(t).split(",") if s.startswith((rules[0].kind, rules[1].kind))) for k, t in enumerate(texts[:300])}
    known = open_table(spark, path).count()
    assert known == len({t or "" for t in texts[:300]})

    want = {k: by_hand(t) for k, t in enumerate(texts)} | {900: by_hand(texts[5])}
    assert sum(map(bool, want.values())) > 100
    assert spans(secret_scan.scan_stored(both, path, rules)) == want
    # Texts of the first run were scanned again for the rules added since, and only for those.
    ledger = open_table(spark, path)
    assert ledger.selectExpr("sum(size(rules))").first()[0] == len({t or "" for t in texts}) * len(rules)
    assert spans(secret_scan.scan_stored(both, path, rules)) == want
    assert open_table(spark, path).count() == ledger.count()


def test_no_texts_leave_an_empty_ledger(spark, tmp_path):
    none = spark.createDataFrame([], "path long, text string")
    for _ in range(2):
        assert secret_scan.scan_stored(none, str(tmp_path / "ledger")).count() == 0
    one = spark.createDataFrame([(1, "token=abcdef1")], "path long, text string")
    assert spans(secret_scan.scan_stored(one, str(tmp_path / "ledger"))) == {1: "assign:0:13"}
