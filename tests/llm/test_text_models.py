"""Piece encoding, language and quality models on small texts made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import language, pieces, quality, reports


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], reports.MODEL_FILE))


def test_codec_agrees_with_the_library(library):
    codec = pieces.Codec(reports.piece_model())
    rng = random.Random(3)
    parts = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)] + list("  \n\t▁é日😀²_0\x00")
    texts = ["", " ", "a" * 5000, " " * 3000] + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert codec.decode(packed).decode() == library.decode(ids)


def test_codec_decodes_broken_bytes_like_the_library(library):
    codec, rng = pieces.Codec(reports.piece_model()), random.Random(4)
    for _ in range(500):
        ids = [rng.choice([rng.randint(3, 258), rng.randint(259, 31999)]) for _ in range(6)]
        assert codec.decode(np.array(ids, "<u4").tobytes()).decode() == library.decode(ids)


def test_ids_round_trip_in_spark(spark):
    model = reports.piece_model()
    rows = spark.createDataFrame([("two words",), ("",), (None,)], "text string").withColumn(
        "ids", pieces.encode_ids(F.col("text"), model))
    assert [r[0] for r in rows.select(pieces.decode_ids(F.col("ids"), model)).collect()] == ["two words", "", ""]


def made_up(syllables, rng):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(30))


def test_languages_are_told_apart_and_letterless_texts_rejected():
    rng = random.Random(1)
    kinds = {"xa": ["ka", "ro", "mi"], "xb": ["str", "uf", "el"]}
    examples = [(made_up(s, rng), name) for _ in range(150) for name, s in kinds.items()]
    model = language.fit_language_model(examples)
    held = [(made_up(s, rng), name) for _ in range(50) for name, s in kinds.items()]
    assert sum(model.predict(t)[0] == name for t, name in held) >= 98
    for text in (None, "", "12 + 3"):
        assert model.predict(text) == ("und", 0.0, False)
    assert language.fit_language_model([]).predict("word")[0] == "und"


def test_quality_follows_the_labels():
    rng = random.Random(2)
    good = [made_up(["ka", "ro", "mi", "ten"], rng) + "." for _ in range(200)]
    bad = [" ".join([rng.choice(["buy", "now"])] * 30) + "!!" for _ in range(200)]
    values = np.array([quality.text_features(t) for t in good + bad])
    labels = np.repeat([1.0, 0.0], 200)
    train = np.arange(400) % 4 != 2
    model = quality.fit_quality_model(values[train], labels[train])
    scores = model.score(values[~train])
    assert ((scores >= 0.7) == (labels[~train] == 1)).mean() > 0.97
    odd = model.score(np.array([quality.text_features(t) for t in (None, "", "x" * 100000)]))
    assert ((odd >= 0) & (odd <= 1)).all()
