"""Repaired conversations against a search through all edits. All turns are made up for the test."""

import heapq
import random

import pytest

from snapcast.llm import turn_repair
from snapcast.llm.turn_repair import ADDED, ASSISTANT, KEPT, NOTHING, audits, cheapest_edits, cost_of, repair_report, repaired
from snapcast.session import configure

SCHEMA = "conv_id long, turn int, role string, text string, audit string, letter long"


def search(letters):
    """(cost, edits) of the cheapest repair, then first in the alphabet: every edit tried, cheapest first."""
    heap, seen = [(0, "", 0, NOTHING)], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(letters) and state in (NOTHING, ASSISTANT):
            return cost, edits
        if (i, state) in seen:
            continue
        seen.add((i, state))
        heapq.heappush(heap, (cost + 2, edits + "I", i, ADDED[state]))
        if i < len(letters):
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, state))
            letter = letters[i]
            if letter not in "bd":
                cut = letter.isupper()
                heapq.heappush(heap, (cost + 2 + cut, edits + "R", i + 1, ADDED[state]))
                if (state, letter.lower()) in KEPT:
                    heapq.heappush(heap, (cost + cut, edits + "K", i + 1, KEPT[state, letter.lower()]))


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    r = random.Random(3)
    for _ in range(3000):
        letters = "".join(r.choices("suauauaxSUAXbd", k=r.randint(0, 10)))
        edits = cheapest_edits(letters)
        assert (cost_of(letters, edits), edits) == search(letters), letters


def test_long_conversation():
    edits = cheapest_edits("ua" * 20_000 + "a" + "ua" * 5)
    assert len(edits) == 40_012 and edits.count("K") == 40_011 and edits.count("I") == 1


@pytest.fixture
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi."),
        # Out of order, a repeated row, a gap, a text cut off, and a second user turn in a row.
        (2, 5, "user", "And now?"), (2, 1, "user", "What is it?"), (2, 2, "assistant", "It is"), (2, 2, "assistant", "It is"), (2, 4, "user", "Why?"),
        (3, None, None, None), (3, 0, "", "No role."), (4, 7, "assistant", " \t\n"),
        (None, 0, "user", "Who?"), (None, 1, "assistant", "Me. \n"),
    ]
    return configure(spark).createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)


def test_faults_and_edits(turns):
    found = {r["conv_id"]: tuple(r)[1:] for r in audits(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 1, 1, 2, 3 + 1 + 2 + 0, "KKDKR"),
        3: (0, 1, 0, 0, 1, 6, "DD"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }


def test_repaired_turns(turns):
    rows = [tuple(r) for r in repaired(turns, audits(turns)).where("conv_id = 2").orderBy("step").collect()]
    assert rows == [(2, 1, "K", "user", "What is it?"), (2, 2, "K", "assistant", "It is"), (2, 3, "K", "user", "Why?"),
                    (2, 4, "R", "assistant", "And now?")]


def test_report_covers_emptied_conversations_and_empty_tables(turns):
    report = {r["conv_id"]: r["repaired_sha256"] for r in repair_report(turns).collect()}
    assert len(report) == 5 and report[3] == report[4] == turn_repair.hashlib.sha256().hexdigest()
    assert report[None] == turn_repair.hashlib.sha256(b"user:Who?\nassistant:Me. \n").hexdigest()
    assert repair_report(turns.limit(0)).count() == 0
