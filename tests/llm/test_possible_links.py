"""Which documents are compared at all. The texts are made up of random words."""

from __future__ import annotations

import random

from snapcast.llm import jaccard_join
from snapcast.session import configure


def words(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(10**6)}" for _ in range(n)]


def test_near_copies_are_linked_once_and_a_shared_passage_links_nothing(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_BYTES", 10_000)  # the hashes of two copies meet in many buckets
    passage = words("shared", 40)
    texts = [words(i, 150) + passage + words(f"{i} end", 150) for i in range(60)]
    texts += [t[:-3] + words("end", 3) for t in texts[:20]]
    docs = configure(spark).createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = jaccard_join.possible_links(docs, 5, 80).collect()
    assert sorted(tuple(r) for r in found) == [(i, 60 + i) for i in range(20)]
