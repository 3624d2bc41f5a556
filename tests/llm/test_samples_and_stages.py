"""Samples for fitting, and each stage of corpus preparation on odd rows made up for the tests."""

import random

import pytest

from tickerlake.llm.samples import HASHES, hash_bound, labelled_sample

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the house stands near a river and the old bridge crosses it where people walk every morning".split(),
         "de": "das alte Haus steht am Fluss und über die Brücke gehen jeden Morgen viele Leute zur Arbeit".split()}


def test_any_number_of_rows_gives_a_sample():
    for rows in (0, 1, 2000, 10**6, 10**11, 10**15):
        assert 0 < hash_bound(2000, rows) <= HASHES
    assert hash_bound(2000, 10**11) * 10**11 / HASHES == pytest.approx(2200, rel=0.01)


def test_rare_labels_have_examples(spark):
    rows = [(i, f"text {i}", "rare" if i % 500 == 0 else "common") for i in range(3000)]
    rows += [(None, "no id", "rare"), (7000, None, "rare"), (7001, "no label", None)]
    found = labelled_sample(spark.createDataFrame(rows, "doc_id long, text string, label string"), 100, per_label=True)
    labels = [label for _, label in found]
    assert (labels.count("rare"), labels.count("common")) == (6, 50)
    assert len(labelled_sample(spark.createDataFrame(rows, "doc_id long, text string, label string"), 100)) == 100


@pytest.fixture(scope="module")
def benchmark(spark, tmp_path_factory):
    """A folder with one benchmark item of twelve words."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, " ".join(f"item{k}" for k in range(12)))], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def texts(count=120):
    rng = random.Random(3)
    for i in range(count):
        lang = ("en", "de")[i % 2]
        yield i, " ".join(rng.choices(WORDS[lang], k=40)), lang


def test_stages_drop_what_they_should_and_keep_the_rest(spark, benchmark):
    footer = "All pages of this made up site share these words at their end and nothing else"
    leak = " ".join(f"item{k}" for k in range(12))
    rows = [(i, f"{t}\n{footer}" if i < 20 else t, lang, "a", 1) for i, t, lang in texts()]
    rows += [(200, None, "en", "a", None), (201, "", "en", "a", 0), (202, "12 34 !", "en", "a", 7),
             (203, rows[50][1], None, None, 3), (50, *rows[50][1:]), (204, f"{rows[60][1]} {leak}", "en", "b", 1),
             (205, " ".join(random.Random(4).choices(WORDS["en"], k=60_000)), "en", "b", 1)]
    documents = spark.createDataFrame(rows, SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())

    known = stages["language ID"](spark, documents, benchmark)
    assert not {200, 201, 202} & set(ids(known)) and len(ids(known)) >= len(rows) - 6
    assert known.columns == documents.columns

    clean = stages["line dedup"](spark, documents, benchmark)
    found = {r.doc_id: r.text for r in clean.collect()}
    assert all(found[i] == t for i, t, _ in texts()) and len(ids(clean)) == len(rows) and found[200] is None
    assert clean.columns == documents.columns

    once = stages["n-gram Jaccard join"](spark, documents, benchmark)
    assert ids(once) == sorted(set(ids(documents)) - {203})
    assert once.columns == documents.columns

    unseen = stages["benchmark decontamination"](spark, documents, benchmark)
    assert ids(unseen) == [i for i in ids(documents) if i != 204]

    tokens = {r.doc_id: r for r in stages["SentencePiece encoding"](spark, documents, benchmark).collect()}
    assert tokens[200].n_tokens == tokens[201].n_tokens == 2 and tokens[205].n_tokens > 60_000
    assert all(len(r.token_ids) == r.n_tokens for r in tokens.values())


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, benchmark, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, spark.createDataFrame([], SCHEMA), benchmark).collect() == []
