"""Exact copies, periodic runs and ranked search against brute force, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import exact_copies, ranked_search, reports, word_runs

SCHEMA = "doc_id long, text string, digest string, n int, terms int, query int, rank int"


def documents(spark, rows):
    """Rows with column names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2, 3, 4) for i, t in rows], SCHEMA)


# ---- exact copies ---------------------------------------------------------------------

def expected_copies(rows):
    squeezed = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for i, text in rows:
        groups[squeezed(text)].append(i)
    out = []
    for i, text in rows:
        group = groups[squeezed(text)]
        keep = min((k for k in group if k is not None), default=None)
        out.append((i, hashlib.sha256(squeezed(text).encode()).hexdigest(), keep, len(group), i == keep))
    return sorted(out, key=repr)


@pytest.mark.parametrize("counters", [3, 10_000])
def test_copies_match_brute_force(spark, counters):
    rng = random.Random(2)
    rows = [(i, rng.choice(["one text", "one\n\n text", "another", f"text {i % 40}", f"own {i}"])) for i in range(300)]
    rows += [(400, None), (401, ""), (402, " "), (403, "\t"), (404, "One text"), (405, "a b"), (406, "a b"),
             (None, "one text"), (None, "nobody's"), (7, "one text"), (7, "one text"), (407, "long " * 50_000)]
    rng.shuffle(rows)
    found = exact_copies.mark_copies(documents(spark, rows), counters).collect()
    assert sorted(((r.doc_id, r.digest.hex(), r.keep_id, r.group_size, r.kept) for r in found), key=repr) == expected_copies(rows)


def test_no_documents_have_no_copies(spark):
    assert exact_copies.mark_copies(documents(spark, [])).collect() == []


def test_counters_miss_no_frequent_value():
    rng = random.Random(4)
    values = [b"hot"] * 900 + [b"warm"] * 400 + [rng.randbytes(4) for _ in range(2000)]
    rng.shuffle(values)
    counters = 20
    found = exact_copies.misra_gries((pd.Series(values[i:i + 100]) for i in range(0, len(values), 100)), counters)
    assert len(found) <= counters
    for value in (b"hot", b"warm"):
        assert values.count(value) - len(values) / counters <= found[value] <= values.count(value)


# ---- periodic runs ----------------------------------------------------------------------

def expected_runs(words):
    """Start, length and period of each run, by comparing all words ``period`` apart."""
    out = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            run = words[start:stop + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                out.append((start, len(run), period))
            start = max(stop, start + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive_texts(rng, count):
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 8)):
            unit = [rng.choice("abcdefgé"[:rng.randint(1, 8)]) for _ in range(rng.randint(1, 9))]
            words += (unit * rng.choice([1, 1, 2, 4, 5, 9]))[rng.randint(0, 2):]
        yield " ".join(words)


def test_runs_match_brute_force(spark):
    rows = list(enumerate(repetitive_texts(random.Random(1), 400)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "a a a a a"), (905, "a\ta\na  a a a a a"),
             (None, "x y " * 9), (3, rows[3][1]), (906, "la " * 40_000)]
    found = documents(spark, rows).select("doc_id", word_runs.find_runs(F.col("text")).alias("f"))
    got = [(r.doc_id, [tuple(x) for x in r.f.runs], r.f.collapsed) for r in found.collect()]
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = expected_runs(words) if len(words) < 9_000 else [(0, len(words), 1)]
        want.append((i, runs, collapsed(words, runs)))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_run_report_names_the_longest_run(spark):
    text = "x x x x x x x then a b a b a b a b"
    rows = {r.doc_id: r for r in reports.periodic_runs(documents(spark, [(1, text), (2, None)])).collect()}
    one, none = rows[1], rows[2]
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 8, 8, 2, 4000)
    assert one.runs_sha256 == hashlib.sha256(b"0,7,1\n8,8,2\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"x then a b").hexdigest()
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


# ---- ranked search ------------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_ranks(rows, items, size):
    counted = [(i, Counter(terms(text))) for i, text in rows]
    filled = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * filled // length
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) & set(c))
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores)[:size])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("size,at_once", [(1, 512), (7, 3), (50, 512)])
def test_search_matches_brute_force(spark, monkeypatch, size, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(6)
    vocabulary = [f"{w}{k}" for k in range(40) for w in ("the", "Ünd", "wort")]
    text = lambda: ", ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(120)], k=rng.randint(1, 60)))
    rows = [(i, text()) for i in range(700)]
    rows += [(900 + i, rows[5][1]) for i in range(150)]
    rows += [(2000, None), (2001, ""), (2002, "?!"), (None, rows[5][1]), (8, rows[8][1]), (2003, "THE0 " * 30_000)]
    items = [(f"q{i}", text()) for i in range(12)] + [("q1", "the0 other"), ("no", None), ("none", "absent"), ("q2", "ünd0")]
    items.append(items[0])
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id string, text string, score int")
    found = ranked_search.search(documents(spark, rows), queries, size).collect()
    assert sorted(map(tuple, found), key=repr) == expected_ranks(rows, items, size)


def test_search_of_nothing_finds_nothing(spark):
    queries = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert ranked_search.search(documents(spark, []), queries).collect() == []
    assert ranked_search.search(documents(spark, [(1, "some text")]), queries.limit(0)).collect() == []
