"""The corpus operators over the stored tables, each a function of ``(spark, folder)``.

``folder`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import benchmarks, boilerplate, exact_copies, language, licences, near_texts, near_vectors, pieces, private_data, quality, ranked_search, repeated_bytes, word_runs
from tickerlake.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"


def piece_model(folder: str | None = None) -> pieces.PieceModel:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return pieces.PieceModel.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def remainder(divisor: int) -> Column:
    """The fold of a document: checksum of its id as text, modulo ``divisor``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them, per document."""
    digests = pieces.round_trip_digests(F.col("text"), piece_model())
    return read_table(spark, folder, "documents").select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores per document, from a model fitted without the held-out quarter."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(remainder(4) != 2).select(
        "doc_id", F.col("quality").alias("label"))
    model = quality.learn_quality(documents.where(remainder(4) != 2).join(labels, "doc_id"))
    return documents.select("doc_id", (remainder(4) == 2).alias("held_out"),
                            quality.quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document, from a model fitted without the held-out third."""
    documents = read_table(spark, folder, "documents")
    model = language.learn_languages(documents.where(remainder(3) != 1))
    return documents.select("doc_id", (remainder(3) == 1).alias("held_out"),
                            language.identify(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts, a digest of the spans that patterns find, and all spans."""
    found = private_data.find_private_data(read_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(private_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(private_data.span_list(F.col("base")), 256).alias("base_sha256"),
                        private_data.span_list(F.col("spans")).alias("spans"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    return boilerplate.drop_boilerplate(read_table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = benchmarks.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that whole documents or whole lines of them state."""
    return licences.scan_licences(read_table(spark, folder, "documents"), licences.known_licences(spark))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    like = near_texts.Likeness(words=3, part=90, whole=100)
    return near_texts.near_duplicate_groups(read_table(spark, folder, "documents"), like).select(
        "doc_id", "n_shingles", "component_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 100-byte strings that also start earlier."""
    cleaned = repeated_bytes.drop_repeated_bytes(read_table(spark, folder, "documents"), length=100)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine similarity of 0.95 or more; one of each group is kept."""
    found = near_vectors.near_vectors(read_table(spark, folder, "embeddings"), similarity=0.95)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for each document, the number of its exact copies, and a digest of its text."""
    return exact_copies.mark_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of words per document, the longest one, and digests of all runs and of the text without repetitions."""
    found = documents.select("doc_id", word_runs.find_runs(F.col("text")).alias("f")).select("doc_id", "f.*")
    # The longest run, of equal ones the first, of those the one with the least period.
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    longest = found.select("*", F.array_max(order).alias("top")).select(
        "doc_id", "runs", "collapsed", (-F.col("top")["col2"]).alias("start"), F.col("top")["length"].alias("length"),
        (-F.col("top")["col3"]).alias("period"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return longest.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
                          F.floor(1000 * F.col("length") / F.col("period")).alias("exponent_milli"),
                          F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                          F.sha2("collapsed", 256).alias("collapsed_sha256"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), size=50)
