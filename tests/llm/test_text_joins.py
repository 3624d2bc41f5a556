"""Operators that compare texts, against brute force on small rows made up for the tests."""

import random
import re
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import (benchmarks, boilerplate, components, licences, near_texts, near_vectors, private_data,
                            repeated_bytes, reports)

SCHEMA = "doc_id long, text string, key_text string, n_dropped int"


def documents(spark, texts):
    """Rows with column names that operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


def sample_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 4)))
    base = [word() for _ in range(120)]
    texts = [(i, " ".join(base[: 60 + i] if i % 3 else [rng.choice([w, w, w, w, w, w, w, w, word()]) for w in base]))
             for i in range(30)]
    return texts + [(30, None), (31, ""), (32, " "), (33, "one"), (34, "One"), (None, " ".join(base)), (5, texts[5][1]),
                    (7, "another text under a used id"), (40, "ab " * 3000)]


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        root[max(top(a), top(b))] = min(top(a), top(b))
    return {n: top(n) for n in nodes}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("words,part", [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, words, part):
    texts = sample_texts()
    sets = []
    for _, text in texts:
        w = re.findall(r"[^ \t-\r]+", (text or "").replace("O", "o"))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and
              100 * len(sets[i] & sets[j]) >= part * len(sets[i] | sets[j])]
    group, least = groups(range(len(sets)), linked), defaultdict(list)
    for k, (doc, _) in enumerate(texts):
        least[group[k]] += [] if doc is None else [doc]
    want = Counter((doc, len(s), min(least[group[k]], default=None)) for k, ((doc, _), s) in enumerate(zip(texts, sets)))
    found = near_texts.near_duplicate_groups(documents(spark, texts), near_texts.Likeness(words, part, 100))
    assert Counter(tuple(r) for r in found.select("doc_id", "n_shingles", "component_id").collect()) == want


def test_near_duplicates_leave_no_shuffle_files_behind(spark):
    def files():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {name for name in blocks.mkString("\n").split("\n") if name.startswith("shuffle_")}

    before = files()
    near_texts.near_duplicate_groups(documents(spark, sample_texts()), near_texts.Likeness())
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before


def test_repeated_bytes_match_brute_force(spark):
    length, seen, want = 40, set(), Counter()
    texts = sample_texts()
    order = sorted({(1 << 63 if i is None else i, t or "") for i, t in texts if i != 7})
    kept = {}
    for doc, text in order:
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for start in range(len(raw) - length + 1):
            part = raw[start:start + length]
            gone[start:start + length] |= part in seen
            seen.add(part)
        kept[doc] = bytes(np.frombuffer(raw, np.uint8)[~gone])
    want = Counter((i, kept[1 << 63 if i is None else i]) for i, _ in texts if i != 7)
    found = repeated_bytes.drop_repeated_bytes(documents(spark, [t for t in texts if t[0] != 7]), length)
    assert Counter((r.doc_id, bytes(r.kept)) for r in found.collect()) == want


@pytest.mark.parametrize("broadcast", [benchmarks.BROADCAST_WINDOWS, 0])
def test_contamination_in_either_join(spark, monkeypatch, broadcast):
    monkeypatch.setattr(benchmarks, "BROADCAST_WINDOWS", broadcast)
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    texts = [(1, "see ALPHA, beta gamma delta epsilon zeta eta theta iota kappa! end"), (2, "beta gamma"), (3, None),
             (4, ""), (5, "x short one y short one"), (5, "x short one y short one"), (None, item)]
    items = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (4, "?")], "item_id long, text string")
    found = benchmarks.contamination(documents(spark, texts), items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found) == Counter([
        (1, 12, 10, ("1",)), (2, 2, 0, ()), (3, 0, 0, ()), (4, 0, 0, ()), (5, 6, 4, ("2",)), (5, 6, 4, ("2",)),
        (None, 12, 12, ("1",))])


def test_private_data_spans_and_contexts(spark):
    # Addresses and numbers are invented.
    texts = [(i, f"my badge is a{i}@b.example ok") for i in range(8)] + [
        (20, "é my badge is QX-4711 ok"), (21, "call +1 (201) 555-0100 or 4111 1111 1111 1111 from 10.0.0.1.9"),
        (22, None), (23, "300.1.1.1 4111111111111112 x" + "a" * 50000), (24, "1" * 30000)]
    found = {r.doc_id: r for r in private_data.find_private_data(documents(spark, texts)).select(
        "doc_id", private_data.span_list(F.col("base")).alias("base"),
        private_data.span_list(F.col("spans")).alias("spans")).collect()}
    assert found[0].base == found[0].spans == "email:12:24"
    assert (found[20].base, found[20].spans) == ("", "email:14:21")
    assert found[21].base == "ip:51:59,card:26:45,phone:5:22"
    assert found[22].spans == found[23].spans == found[24].spans == ""


def test_private_data_is_counted_by_kind(spark, tmp_path):
    # Addresses and numbers are invented.
    texts = [(1, "a@b.example, c@d.example and e@f.example from 10.0.0.1"), (2, "10.0.0.1 or 10.0.0.2"),
             (3, "call +1 (201) 555-0100"), (4, "4111 1111 1111 1111, " * 2), (5, None), (6, "a@b" + ".c" * 20000)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = reports.document_private_data(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found} == {
        1: (3, 1, 0, 0), 2: (0, 2, 0, 0), 3: (0, 0, 0, 1), 4: (0, 0, 2, 0), 5: (0, 0, 0, 0), 6: (1, 0, 0, 0)}


def test_boilerplate_goes_but_copies_stay(spark):
    rng = random.Random(8)
    own = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(8))
    copied = f"{own()}\n{own()}"
    texts = [(i, f"Page {i} of this site\n{own()}") for i in range(15)] + [(50 + i, copied) for i in range(15)] + [(99, None)]
    found = boilerplate.drop_boilerplate(documents(spark, texts))
    assert found.columns == ["doc_id", "text", "key_text", "n_dropped"]
    got = {r.doc_id: r.text for r in found.collect()}
    assert got == {i: t if t is None or i >= 50 else t.split("\n")[1] for i, t in texts}


def prose(rng, words=8):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


def test_every_shared_line_goes_whatever_its_hash(spark):
    rng = random.Random(9)
    shared = [[prose(rng, 6) for _ in range(3)] for _ in range(60)]
    own = {(k, i): prose(rng) for k in range(60) for i in range(12)}
    texts = [(100 * k + i, "\n".join([shared[k][0], line, *shared[k][1:]])) for (k, i), line in own.items()]
    found = boilerplate.drop_boilerplate(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in found} == {100 * k + i: line for (k, i), line in own.items()}


def test_a_group_of_copies_does_not_keep_a_shared_line(spark):
    rng = random.Random(10)
    footer, line = prose(rng), prose(rng, 30)
    edited = [" ".join(w if k != i % 30 else prose(rng, 1) for k, w in enumerate(line.split())) for i in range(40)]
    bodies = [prose(rng) for _ in range(12)] + edited + [line] * 40
    found = boilerplate.drop_boilerplate(documents(spark, [(i, f"{b}\n{footer}") for i, b in enumerate(bodies)])).collect()
    assert {r.doc_id: r.text for r in found} == dict(enumerate(bodies))


def test_shorter_lines_need_more_documents(spark):
    rng = random.Random(11)
    passage, phrase = prose(rng, 25), prose(rng, 5)
    texts = [(i, prose(rng), [passage] * (i < 2) + [phrase] * (i < 5) + ["Menu"] * (i < 40)) for i in range(45)]
    found = boilerplate.drop_boilerplate(documents(spark, [(i, "\n".join([own, "", *more])) for i, own, more in texts]))
    assert {r.doc_id: r.text for r in found.collect()} == {
        i: "\n".join([own, ""] + [phrase] * (i < 5)) for i, own, _ in texts}


def test_licences_by_canonical_text(spark):
    mit = licences.KNOWN[0][1]
    texts = [(1, "Copyright (c) 2020 Someone\n" + mit.upper().replace("\n", " \n")), (2, "intro\nReleased under the MIT licence"),
             (3, None), (4, ""), (5, "free text"), (5, "free text")]
    found = licences.scan_licences(documents(spark, texts), licences.known_licences(spark)).collect()
    assert Counter((r.doc_id, r.licence, tuple(r.notices)) for r in found) == Counter([
        (1, "MIT", ()), (2, None, ("MIT",)), (3, None, ()), (4, None, ()), (5, None, ()), (5, None, ())])


def test_whole_licences_with_and_without_headings(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    whole = {f.stem: f.read_text() for f in folder.iterdir()}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= set(whole)
    mit = licences.KNOWN[0][1].split("\n\n", 1)[1]
    gpl, apache, bsd = whole["GPL-3.0"], whole["Apache-2.0"], whole["BSD-3-Clause"]
    texts = [*whole.items(), ("MIT", mit), ("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n{mit}"),
             ("GPL-3.0", gpl[gpl.index("Preamble"):]), ("Apache-2.0", apache[:apache.index("APPENDIX")]),
             ("BSD-3-Clause", bsd[bsd.index("Redistribution"):]), (None, gpl[:5000])]
    found = licences.scan_licences(documents(spark, [(i, t) for i, (_, t) in enumerate(texts)]), licences.known_licences(spark))
    assert {r.doc_id: r.licence for r in found.collect()} == {i: name for i, (name, _) in enumerate(texts)}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(12, 16))
    x = (points[rng.integers(0, 12, 150)] + rng.normal(size=(150, 16)) * 0.28).astype("f4")
    x[10] = x[11]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1)]
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    group = groups(range(len(x)), np.argwhere(close).tolist())
    want = {(i, int(close[i].sum()), group[i]) for i in range(len(x))} | {(i, 0, i) for i in (200, 201, 202)}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies int")
    assert {tuple(r) for r in near_vectors.near_vectors(frame, 0.95, list_size=20).collect()} == want
    assert near_vectors.near_vectors(frame.limit(0)).collect() == []


def test_near_vectors_in_large_groups_and_tiles(spark, monkeypatch):
    """A third of all vectors are near copies of one; the others come in small groups or alone."""
    monkeypatch.setattr(near_vectors, "TILE_NUMBERS", 32 * 150)
    rng = np.random.default_rng(8)
    points = rng.normal(size=(500, 32))
    which = np.concatenate([np.zeros(500, int), rng.integers(1, 500, 1000)])
    x = (points[which] + rng.normal(size=(1500, 32)) * 0.2).astype("f4")
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    found = {r.vec_id: r for r in near_vectors.near_vectors(frame, 0.95, list_size=30).collect()}
    links = np.array([found[i].n_links for i in range(len(x))])
    assert (links <= close.sum(axis=1)).all() and links.sum() % 2 == 0
    assert links.sum() >= 0.95 * close.sum() and links[500:].sum() >= 0.95 * close[500:].sum()
    certain = {r.vec_id: r for r in near_vectors.near_vectors(frame, 0.95, list_size=30, reach=float("inf")).collect()}
    group = groups(range(len(x)), np.argwhere(close).tolist())
    assert {i: (r.n_links, r.component_id) for i, r in certain.items()} == {i: (close[i].sum(), group[i]) for i in range(len(x))}


def test_empty_tables(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (near_texts.near_duplicate_groups(none, near_texts.Likeness()), repeated_bytes.drop_repeated_bytes(none),
                  benchmarks.contamination(none, items), private_data.find_private_data(none),
                  boilerplate.drop_boilerplate(none), licences.scan_licences(none, licences.known_licences(spark))):
        assert found.collect() == []
