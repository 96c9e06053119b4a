"""The corpus operators against plain restatements, on small rows built here.

Words, credentials and licence folders in these texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from snapcast.llm import fingerprints, jaccard_join, licenses, mixing, neighbours, packing, quality, repeats, secret_scan, token_trees
from snapcast.llm.tokens import tokenizer_spec, with_token_counts
from snapcast.session import configure

SCHEMA = "doc_id long, text string, source string, score double, kind string"


@pytest.fixture(scope="module")
def texts():
    """Random prose with exact and near copies, a shared passage, odd rows and a very long text."""
    r = random.Random(5)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(r.choices(words, k=n))

    out = [prose(r.randint(1, 300)) for _ in range(60)]
    shared = prose(60)
    out += [out[3], out[3], out[7].upper(), f"{prose(30)}\n{shared} {prose(9)}", f"{prose(12)} {shared}"]
    for _ in range(12):
        near = out[0].split() + out[1].split()
        near[r.randrange(len(near))] = "changed"
        out.append(" ".join(near))
    return [*out, None, "", "  \n ", "one", "to " * 400, prose(40_000), "<|endoftext|> It's, O'Clock 12.5"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return configure(spark).createDataFrame([(i, t, f"s{i % 3}", 0.5, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return configure(spark).createDataFrame([], SCHEMA)


@pytest.mark.parametrize("words, percent, block", [(3, 90, 512), (5, 80, 4)])
def test_near_duplicates_lose_no_link(docs, texts, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    sets, group = [], list(range(len(texts)))
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = sorted((group[i], group[j]))[::-1]
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(docs, words, percent).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("common", [2_000, 1])
def test_repeats_are_removed_exactly(docs, texts, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    seen, want = set(), {}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        windows = [b[p:p + 50] for p in range(len(b) - 49)]
        gone = np.zeros(len(b), bool)
        for p, w in enumerate(windows):
            if w in seen:
                gone[p:p + 50] = True
        seen.update(windows)
        want[i] = (len(b), int(gone.sum()), hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest())
    got = repeats.remove_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in got} == want


def test_stretches_under_one_minimizer_differ_by_any_bit(docs, monkeypatch):
    def narrow(*args, full=repeats.stretches):
        gram, content, *rest = full(*args)
        return gram, (content & np.uint64(2**24 - 1)) << np.uint64(32), *rest

    exact = sorted(repeats.remove_repeats(docs).select("doc_id", "n_removed", "kept_sha256").collect())
    monkeypatch.setattr(repeats, "stretches", narrow)
    assert sorted(repeats.remove_repeats(docs).select("doc_id", "n_removed", "kept_sha256").collect()) == exact


def test_documents_without_id_are_kept_and_redacted(spark):
    text = " ".join(f"word{k}" for k in range(40))
    rows = [(1, text), (2, text), (None, text), (None, f"{text} password=abc123"), (None, None)]  # a made-up password
    docs = configure(spark).createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").checkpoint()
    clean = corpus_pipeline.redact_secrets(spark, kept, "").collect()
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in clean) == [
        ("1", text), ("None", "None"), ("None", text), ("None", f"{text} [secret]")]
    got = {(r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"]).decode()) for r in repeats.remove_repeats(docs).collect()}
    n = len(text)
    assert got == {(1, n, 0, text), (2, n, n, ""), (None, n, 0, text), (None, n + 16, 0, f"{text} password=abc123"), (None, 0, 0, "")}


def test_each_text_under_one_id_is_redacted_by_itself(spark):
    texts = ["password=abcdef12", "a longer start, then password=zyxwvu98", "nothing here"]  # made-up passwords
    docs = configure(spark).createDataFrame([(7, t, "en", "s", 1) for t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    clean = corpus_pipeline.redact_secrets(spark, docs, "").collect()
    assert sorted(r["text"] for r in clean) == ["[secret]", "a longer start, then [secret]", "nothing here"]


def test_mixing_keeps_columns_named_like_its_own_figures(spark, docs):
    clash = docs.withColumns({"n_tokens": F.length("text"), "tokens": F.lit("t"), "repeats": F.lit("r"), "until": F.lit(1), "share": F.lit(2)})
    got = mixing.mix_sources(clash, max_repeats=2.0)
    assert got.columns == [*clash.columns, "weight", "pass", "block", "position"]
    assert {(r["tokens"], r["repeats"], r["until"], r["share"]) for r in got.collect()} == {("t", "r", 1, 2)}


def test_token_counts_are_those_of_the_tokenizer(docs, texts):
    spec = tokenizer_spec()
    tokenizer = Tokenizer.from_str(spec)
    got = {r["doc_id"]: r["n_tokens"] for r in with_token_counts(docs, spec).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_packing_keeps_every_token_once(docs, texts):
    spec = tokenizer_spec()
    rows = packing.pack(docs, spec).collect()
    tokenizer, pieces, sequences = Tokenizer.from_str(spec), {}, {}
    for r in rows:
        pieces[r["doc_id"], r["piece"]] = (r["start"], r["length"], r["ids_crc32"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    want = {}
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for k, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start:start + 4096]
            want[i, k] = (start, len(piece), zlib.crc32(piece.tobytes()))
    assert pieces == want and len(rows) == len(want)
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([n for _, n in places])
        assert [o for o, _ in places] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_secrets_are_found_once_and_joined_to_every_path(spark):
    key = "AKIA" + "Q7" * 8
    rows = [(1, f"é password = 'abc123' then {key}"), (2, f"é password = 'abc123' then {key}"), (3, "passwd: token: abcdefghi"),
            (4, None), (5, ""), (6, "x" * 100_000 + " " + "0f" * 12), (6, "other"), (None, "Secret=abcdef")]
    versions = configure(spark).createDataFrame(rows, "path long, text string")
    ledger = secret_scan.scan_unseen(versions)
    assert ledger.count() == 6
    assert secret_scan.scan_unseen(versions, ledger).count() == 0
    found = {(r[0], r[1]) for r in secret_scan.findings(versions, ledger).select("path", secret_scan.span_list(F.col("findings"))).collect()}
    assert found == {(1, "assign:2:20,access:27:47"), (2, "assign:2:20,access:27:47"), (3, ""), (4, ""), (5, ""),
                     (6, "hex:100001:100025"), (6, ""), (None, "assign:0:13")}
    clean = versions.where("path = 1").join(secret_scan.findings(versions, ledger), "path").select(secret_scan.redact(F.col("text"), F.col("findings")))
    assert clean.first()[0] == "é [secret]' then [secret]"


def test_private_keys_are_redacted_whole(spark):
    r = random.Random(3)  # the keys are random letters, made up for the test
    lines = ["".join(r.choices("ABCxyz0189+/", k=64)) for _ in range(2_000)] + ["Qx7="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    cases = {
        "\n".join(["a", begin, *lines, end, "b c"]): "a\n[secret]\nb c",
        "\n".join(["a", begin, headers, *lines, end, "b c"]): "a\n[secret]\nb c",
        "\\n".join(['k = "' + begin, *lines, end + '"']): 'k = "[secret]"',
        "\n".join(["a", begin, *lines, "", "b c"]): "a\n[secret]\n\nb c",
        "\n".join(["a", begin, headers, *lines[:9], "Qx"]): "a\n[secret]",
        "\n".join(["# " + x for x in (begin, *lines)]): "# [secret]",
        "\n".join([begin, *lines[:5], begin, *lines[5:], end, "b"]): "[secret]\n[secret]\nb",
        f"The line {begin} opens a key.": "The line [secret] opens a key.",
    }
    versions = configure(spark).createDataFrame(list(enumerate(cases)), "path long, text string")
    found = secret_scan.findings(versions, secret_scan.scan_unseen(versions))
    clean = versions.join(found, "path").select("path", secret_scan.redact(F.col("text"), F.col("findings"))).collect()
    assert [text for _, text in sorted(clean)] == list(cases.values())


def test_logins_of_any_length_are_found(spark):
    name, password = "n" * 250, "p.q" * 5_000  # made up for the test
    versions = configure(spark).createDataFrame([(1, f"see https://{name}:{password}@host/x")], "path long, text string")
    found = secret_scan.findings(versions, secret_scan.scan_unseen(versions)).select(secret_scan.span_list(F.col("findings")))
    assert found.first()[0] == f"url_login:9:{9 + 3 + 250 + 1 + 15_000 + 1}"


def test_neighbours_equal_brute_force(spark):
    r = np.random.default_rng(2)
    v = [r.normal(size=6).tolist() for _ in range(150)]
    v[7], v[8] = v[9], v[9]
    odd = [None, [], [0.0] * 6, [1.0, None] + [0.0] * 4, [float("nan")] * 6, [1.0, 2.0]]
    rows = configure(spark).createDataFrame(list(enumerate([*v, *odd])), "vec_id long, embedding array<double>")
    unit = np.array(v) / np.linalg.norm(v, axis=1)[:, None]
    got = {}
    for x in neighbours.nearest(rows.where("vec_id % 10 = 0 or vec_id >= 150"), rows).orderBy("query_id", "rank").collect():
        got.setdefault(x["query_id"], []).append(x["vec_id"])
    assert got == {q: sorted((i for i in range(150) if i != q), key=lambda i: (-round(float(unit[q] @ unit[i]), 12), i))[:5]
                   for q in range(0, 150, 10)}


def test_mix_uses_everything_and_levels_sources(spark):
    rows = [(i, "big" if i % 5 else ("small" if i % 10 else None), 100) for i in range(5_000)]
    docs = configure(spark).createDataFrame([*rows, (9_999, "void", None)], "doc_id long, source string, n_tokens long")
    mixed = mixing.mix_sources(docs, max_repeats=2.0).groupBy("source").agg(
        F.count("*").alias("n"), F.count_distinct("doc_id").alias("d"), F.max("pass").alias("p")).collect()
    got = {r["source"]: (r["n"], r["d"], r["p"]) for r in mixed}
    assert got["big"] == (4_000, 4_000, 0) and got["void"] == (1, 1, 0)
    assert all(got[s][1] == 500 and 950 <= got[s][0] <= 1_000 for s in ("small", None))


def test_trees_tell_equal_texts_and_locate_edits(spark):
    a = "first line here\nsecond line\n\nnew section\nlast words of it"
    df = configure(spark).createDataFrame([(a, a.replace("second", "edited")), (a, a), (None, ""), (a, a.replace("\n\n", "\n"))], "a string, b string")
    a, b = (fingerprints.merkle_tree(F.col(c)) for c in "ab")
    rows = df.select(fingerprints.fingerprint(a) == fingerprints.fingerprint(b), fingerprints.changed_paragraphs(a, b),
                     fingerprints.likeness(a["root"], fingerprints.leaves_of(a), b["root"], fingerprints.leaves_of(b))).collect()
    assert [r[0] for r in rows] == [False, True, True, False]
    assert [tuple(x) for x in rows[0][1]] == [(0, 1)] and rows[1][1] == [] and rows[0][2] == pytest.approx(10 / 11) and rows[1][2] == 1.0


def test_likeness_survives_small_edits(spark):
    r = random.Random(4)
    words = [f"w{r.randrange(900)}" for _ in range(600)]
    few = r.choices(["to", "be", "or", "not"], k=3_000)
    pairs = [(words, words[:200] + ["new"] + words[200:], 0.9), (words, words[1:], 0.9), (words[:14], words[:7] + words[300:307], 0.5),
             (few, few[:1_500] + words, 0.5), (["to"] * 900, ["to"] * 450 + words[:450], 0.4)]
    df = configure(spark).createDataFrame([(k, " ".join(a), " ".join(b)) for k, (a, b, _) in enumerate(pairs)], "k int, a string, b string")
    a, b = (fingerprints.merkle_tree(F.col(c)) for c in "ab")
    got = df.select("k", fingerprints.likeness(a["root"], fingerprints.leaves_of(a), b["root"], fingerprints.leaves_of(b)).alias("like")).collect()
    assert all(pairs[k][2] <= like < 1 for k, like in got), got


def test_texts_with_equal_leaf_codes_have_different_trees(spark):
    seen, pair = {}, None
    for k in range(10_000_000):  # two words of one length and CRC
        word = hashlib.md5(str(k).encode()).hexdigest()
        if (code := zlib.crc32(word.encode())) in seen:
            pair = seen[code], word
            break
        seen[code] = word
    df = configure(spark).createDataFrame([pair], "a string, b string")
    a, b = (fingerprints.merkle_tree(F.col(c)) for c in "ab")
    row = df.select(a["root"] == b["root"], F.size(fingerprints.changed_paragraphs(a, b)), F.crc32("a") == F.crc32("b")).first()
    assert tuple(row) == (False, 1, True)


def test_licences_are_own_or_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "text"), ("a/b/y.txt", "top\nLicensed under the Apache License, Version 2.0."),
             ("c/z.txt", None), (None, "no licence to speak of here, only words"), ("a/b/x.txt", "text")]
    got = licenses.licence_of_files(configure(spark).createDataFrame(files, "path string, text string")).collect()
    assert sorted((str(r["path"]), r["licence"], r["found"]) for r in got if r["licence"]) == [
        ("a/LICENSE", "MIT", "own"), ("a/b/x.txt", "MIT", "directory"), ("a/b/x.txt", "MIT", "directory"), ("a/b/y.txt", "Apache-2.0", "own")]
    assert len(got) == len(files)


def test_whole_licences_headers_and_tags_are_told_apart(spark):
    whole = {licence: text for licence, text in licenses.TEMPLATES if text.count("\n") > 9}
    gnu = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\n"
           "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    cases = [(f"Copyright (c) 2021 Some Body\n\n{text}", licence) for licence, text in whole.items()] + [
        ("GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007\n\n" + whole["GPL-3.0"].split("\n", 2)[2], "AGPL-3.0"),
        ("# " + gnu.format("General", 2).replace("\n", "\n# ") + "\nimport os", "GPL-2.0"),
        ("/*\n * " + gnu.format("Lesser General", "2.1").replace("\n", "\n * ") + "\n */\nint x;", "LGPL-2.1"),
        ("// " + whole["BSD-2-Clause"].replace("\n", "\n// ") + "\nint x;", "BSD-2-Clause"),
        ("GNU Lesser General Public License, version 3", "LGPL-3.0"), ("GNU Affero General Public License, version 3", "AGPL-3.0"),
        ("Licensed under the GPL version 2.0", "GPL-2.0"), ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"), ("# SPDX-License-Identifier: Apache-2.0 OR MIT", "Apache-2.0 OR MIT"),
        ("The copyright of this poem is a matter of dispute.", None)]
    files = configure(spark).createDataFrame([(f"d{k}/x", text) for k, (text, _) in enumerate(cases)], "path string, text string")
    got = {r["path"]: r["licence"] for r in licenses.licence_of_files(files).collect()}
    assert {k: (got[f"d{k}/x"], want) for k, (_, want) in enumerate(cases) if got[f"d{k}/x"] != want} == {}


def test_edited_counts_equal_full_counts(docs, texts):
    spec, r = tokenizer_spec(), random.Random(3)
    n = F.length("text")
    edits = F.array(*[F.struct(F.floor(n * a).cast("int").alias("start"), F.floor(n * a + b).cast("int").alias("end"), F.lit(t).alias("text"))
                      for a, b, t in ((0.1, 0, "in word"), (0.1, 3, None), (0.5, 9, " "), (0.9, 2_000, "end"))])
    trees = token_trees.count_tokens(docs, spec)
    tokenizer = Tokenizer.from_str(spec)
    for row in trees.select("doc_id", "n_tokens").collect():
        assert row["n_tokens"] == len(tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids)
    for row in token_trees.recount_edited(trees.withColumn("edits", edits), spec).select("edited_text", "n_tokens").collect():
        assert row["n_tokens"] == len(tokenizer.encode(row["edited_text"], add_special_tokens=False).ids)


def test_quality_on_held_out_documents(spark, tables_root):
    from snapcast.llm.queries import document_quality

    folder = os.path.join(tables_root, "sf0.01")
    scored = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    assert scored.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_empty_tables_give_no_rows(spark, empty):
    spec = tokenizer_spec()
    labels = spark.createDataFrame([], "doc_id long, label int")
    files = empty.select(F.col("source").alias("path"), "text")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for out in (jaccard_join.near_duplicates(empty), repeats.remove_repeats(empty), packing.pack(empty, spec),
                secret_scan.findings(files, secret_scan.scan_unseen(files)), licenses.licence_of_files(files), neighbours.nearest(vectors, vectors),
                mixing.mix_sources(empty.withColumn("n_tokens", F.lit(1))), token_trees.count_tokens(empty, spec),
                quality.score(empty, quality.fit(empty, labels))):
        assert out.count() == 0
