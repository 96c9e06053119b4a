"""Host rules: figures against plain counts, and rates of small and large hosts."""

import random
import re
from collections import Counter

from snapcast.llm.host_rules import BASE_RULES, FIGURES, failures_by_host, judge, measure, priors, verdicts
from snapcast.session import configure

WORD = r"[^\x20\x09-\x0D]+"


def plain(text):
    words = re.findall(WORD, text or "")
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    again = {at + k for at, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_figures():
    r = random.Random(1)
    texts = [None, "", " \n\t", "a", "a a a", "a a a a", "é x y # $\r\nb \nb\nb", "a b c " * 5_000]
    texts += ["".join(r.choices(["a", "b", "é", " ", " ", "\n", "|", "\x0b"], k=r.randint(0, 60))) for _ in range(500)]
    assert [measure(t) for t in texts] == [plain(t) for t in texts]


def prose(r, n):
    return " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n))


def test_hosts_that_mostly_fail_are_dropped(spark):
    r = random.Random(4)
    rows = [("big", prose(r, 80)) for _ in range(60)] + [("big", "short")] * 3
    rows += [("poor", "short")] * 30 + [("poor", prose(r, 80))]
    rows += [(f"h{i}", prose(r, 80)) for i in range(20)] + [("two", "short"), ("two", prose(r, 80))]
    rows += [(None, prose(r, 80)), (None, None)]
    docs = configure(spark).createDataFrame([(i, h, t, 1, "x") for i, (h, t) in enumerate(rows)],
                                            "doc_id long, host string, text string, docs int, n_words string").repartition(3)
    found = judge(docs, "host").collect()
    assert len(found) == len(rows)
    assert {r["host"] for r in found if r["host_failed"]} == {"poor"}
    assert sum(r["base_failed"] for r in found) == 3 + 30 + 1 + 1
    assert judge(docs.limit(0), "host").count() == 0


def test_rates_of_small_hosts_are_drawn_to_the_mean(spark):
    spark = configure(spark)
    figures = [("a", 10)] * 900 + [("a", 90)] * 100 + [("b", 90)] * 1000 + [("c", 10)]
    measured = spark.createDataFrame([(h, n, 0, 0, 0, 0) for h, n in figures], "host string, " + ", ".join(f"{f} long" for f in FIGURES))
    hosts = failures_by_host(measured, "host", BASE_RULES)
    rate = {r["host"]: r["short_rate"] for r in verdicts(hosts, priors(hosts, BASE_RULES)).collect()}
    assert abs(rate["a"] - 0.9) < 0.01 and rate["b"] < 0.01 and 0.45 < rate["c"] < 0.9
