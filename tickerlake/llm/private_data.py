"""Personal data: patterns for four kinds of identifiers, extended by bootstrapped contexts.

Spans that match a kind's pattern and its check are the base: e-mail addresses, IP addresses,
payment cards and phone numbers.  They also serve as seeds.  The words before an identifier
are its context; contexts and identifiers form a bipartite graph.  In each round a context is
scored by the share of its identifiers that are known to be of one kind, and an identifier by
its best context; identifiers of trusted contexts join the known ones, so that identifiers in
a form that no pattern covers are found by the company they keep.

Everything is built-in column functions.  Positions are in code points.  Null texts are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.rows import KEY, keyed
from tickerlake.session import shared_root

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
# Each match can only begin where a run of its first characters begins or the last match ended;
# saying so keeps the search linear on texts that are one long run.  Repeated groups never give
# back what they took, which also spares the stack on names of very many parts.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Words with digits, the form of anything that contexts may identify.
    "other": r"(?<!\S)[^\s0-9]*+[0-9]\S*+",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a match of a kind's pattern passes the kind's check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
            .when(kind == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15))
            .otherwise(F.lit(True)))


def matches(rows: DataFrame) -> DataFrame:
    """Key, kind, value, before (the text since the last match), first, stop of each pattern's matches."""
    def of(kind: str) -> Column:
        found = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
        between = F.when(F.size(found) > 0, F.split("text", PATTERNS[kind], -1))
        return F.struct(F.lit(kind).alias("kind"), found.alias("value"), between.alias("before"))

    listed = rows.where(F.col("text").rlike("[0-9@]")).select(*KEY, F.explode(F.array(*map(of, PATTERNS))).alias("m"))
    each = listed.where(F.size("m.value") > 0).select(
        *KEY, "m.kind", F.posexplode(F.arrays_zip(F.col("m.value").alias("value"), F.slice(
                "m.before", 1, F.size("m.value")).alias("before"))).alias("at", "x")).dropDuplicates([*KEY, "kind", "at"])
    so_far = Window.partitionBy(*KEY, "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.length("x.value") + F.length("x.before")).over(so_far)
    return each.select(*KEY, "kind", "x.value", F.substring("x.before", -60, 60).alias("before"),
                       (stop - F.length("x.value")).alias("first"), stop.alias("stop"))


def contextual(found: DataFrame, rounds: int, min_seeds: int, min_share: float) -> DataFrame:
    """Spans of words with digits whose context is trusted: key, kind, first, stop.

    ``found``: key, kind, value, before, first, stop of the valid matches.  A context is the last two
    words before an identifier.  It is trusted for a kind with at least ``min_seeds`` different known
    identifiers of that kind, which make up at least ``min_share`` of all its identifiers.
    """
    words = F.filter(F.split(F.lower("before"), r"[^\p{L}=:]+"), lambda w: w != "")
    context = F.when(F.size(words) >= 2, F.concat_ws(" ", F.slice(words, -2, 2)))
    placed = found.withColumn("context", context).where("context is not null")
    seeds = placed.where("kind != 'other'")
    trimmed = F.regexp_replace("value", r"[^\p{L}\p{N}]+$", "")
    others = placed.where("kind = 'other'").withColumn("value", trimmed).withColumn(
        "stop", F.col("first") + F.length("value")).where(F.length("value") >= 5)
    # The part of a phone number or card after a blank is a word with digits as well.
    inside = others.alias("o").join(found.where("kind != 'other'").alias("b"), KEY).where(
        "o.first < b.stop and b.first < o.stop").select(*KEY, F.col("o.first").alias("first")).distinct()
    others = others.join(inside, [*KEY, "first"], "left_anti")
    graph = others.groupBy("context", "value").agg(F.lit(None).cast("string").alias("known")).unionByName(
        seeds.groupBy("context", "value").agg(F.min("kind").alias("known")))
    for _ in range(rounds):
        trusted = trusted_contexts(graph, min_seeds, min_share)
        scored = graph.join(trusted, "context").groupBy("value").agg(F.max_by("kind", "share").alias("guess"))
        graph = graph.join(scored, "value", "left").select(
            "context", "value", F.coalesce("known", "guess").alias("known"))
    return others.join(trusted_contexts(graph, min_seeds, min_share).select("context", F.col("kind").alias("as")),
                       "context").select(*KEY, F.col("as").alias("kind"), "first", "stop")


def trusted_contexts(graph: DataFrame, min_seeds: int, min_share: float) -> DataFrame:
    """context, kind, share of the contexts in ``graph`` (context, value, known) that identify a kind."""
    counted = graph.groupBy("context", "known").agg(F.count("*").alias("n")).groupBy("context").agg(
        F.sum("n").alias("total"), F.max(F.when(F.col("known").isNotNull(), F.struct("n", "known"))).alias("top"))
    share = F.col("top.n") / F.col("total")
    return counted.where((F.col("top.n") >= min_seeds) & (share >= min_share)).select(
        "context", F.col("top.known").alias("kind"), share.alias("share"))


def find_private_data(documents: DataFrame, rounds: int = 2, min_seeds: int = 5, min_share: float = 0.5) -> DataFrame:
    """Personal data in each row of ``documents`` (doc_id, text).

    Returns doc_id, base and spans, one row per input row: sorted arrays of (place of the kind in
    ``KINDS``, first, stop), of the patterns alone and with what contexts add.  Added spans never
    overlap base ones.
    """
    rows = keyed(documents)
    shared_root(documents.sparkSession)
    found = matches(rows).where(is_valid(F.col("kind"), F.col("value"))).checkpoint()
    base = found.where("kind != 'other'").select(*KEY, "kind", "first", "stop", F.lit(True).alias("base"))
    added = contextual(found, rounds, min_seeds, min_share).withColumn("base", F.lit(False))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    span = F.struct(place.alias("kind"), F.col("first").cast("int").alias("first"), F.col("stop").cast("int").alias("stop"))
    spans = base.unionByName(added).groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.when(F.col("base"), span))).alias("base"),
        F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<kind:int,first:int,stop:int>>")
    return rows.select("doc_id", *KEY).join(spans, KEY, "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:first:stop``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["first"].cast("string"), s["stop"].cast("string"))), ",")
