"""License scan: signature rules with priorities over normalised words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import documents
from riskframe.llm.license_rules import gate_words, signature_rules

#: Phrases that are counted wherever they stand, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

RULES = signature_rules()


def _n_words(text: Column) -> Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))) / 2).cast("long")


def _signature_labels(text: Column) -> Column:
    """Labels of all rules that match, without matches that lie inside one of higher priority."""
    keywords, patterns, labels = (F.split(F.lit("\n".join(column)), "\n") for column in (
        [r.keyword for r in RULES], [f"(?<= )(?:{r.pattern})(?= )" for r in RULES], [r.label for r in RULES],
    ))

    def places(rank: Column) -> Column:
        pattern = F.get(patterns, rank)
        matches = F.regexp_extract_all(text, pattern, F.lit(0))
        pieces = F.zip_with(F.split(text, pattern), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")))

        def add(done: Column, piece: Column) -> Column:
            start = done["at"] + piece["gap"]
            end = start + F.coalesce(piece["size"], F.lit(0))
            match = F.struct(rank.alias("rank"), start.alias("start"), end.alias("end"))
            return F.struct(end.alias("at"), F.when(piece["size"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(match))).alias("found"))

        none = F.array().cast("array<struct<rank:int,start:int,end:int>>")
        return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda done: done["found"])

    def kept(found: Column) -> Column:
        def inside(m: Column) -> Column:
            return F.exists(found, lambda o: (o["rank"] < m["rank"]) & (o["start"] <= m["start"]) & (o["end"] >= m["end"]))

        return F.array_distinct(F.transform(F.filter(found, lambda m: ~inside(m)), lambda m: F.get(labels, m["rank"])))

    present = F.filter(F.sequence(F.lit(0), F.lit(len(RULES) - 1)), lambda i: F.contains(text, F.get(keywords, i)))
    return F.flatten(F.transform(F.array(F.flatten(F.transform(present, places))), kept))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and signatures in every text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the plain phrases; ``labels`` adds what the
    signature rules find.  ``score`` is 0 without a finding and nears 1 with the number of different labels.  Missing and
    empty texts have no words; every row gives one row, whatever its id.
    """
    lower = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", "  "))
    rows = docs.select("doc_id", F.when(words != "", F.concat(F.lit(" "), words, F.lit(" "))).otherwise("").alias("words"))
    rows = rows.select("doc_id", "words", _n_words(F.col("words")).alias("n_words"))
    places, text = [], F.col("words")
    for phrase, label in PHRASES.items():
        spaced = " " + phrase.replace(" ", "  ") + " "
        parts = F.split(text, spaced)
        place = F.struct(
            F.lit(label).alias("label"), (F.size(parts) - 1).cast("long").alias("n"), _n_words(parts[0]).alias("first"),
            (F.col("n_words") - _n_words(F.element_at(parts, -1)) - len(phrase.split())).alias("last"),
        )
        places.append(F.when(F.contains(text, F.lit(spaced)), place))
    any_phrase = F.contains(text, F.lit("licen")) | F.contains(text, F.lit(" cc  by "))
    none = F.array().cast("array<struct<label:string,n:long,first:long,last:long>>")
    found = F.when(any_phrase, F.filter(F.array(*places), lambda p: p.isNotNull())).otherwise(none)
    gate = F.lit(False)
    for word in gate_words(RULES):
        gate = gate | F.contains(text, F.lit(word))
    american = F.replace(text, F.lit("licence"), F.lit("license"))
    rows = rows.select("doc_id", "n_words", found.alias("places"), F.when(gate, american).alias("signed"))
    more = F.when(F.col("signed").isNotNull(), _signature_labels(F.col("signed"))).otherwise(F.array().cast("array<string>"))
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    rows = rows.select("*", base.alias("base"), more.alias("more"))
    both = F.array_distinct(F.concat("base", "more"))
    return rows.select(
        "doc_id", "n_words", F.aggregate("places", F.lit(0).cast("long"), lambda a, p: a + p["n"]).alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"), F.array_join(F.array_sort(both), ",").alias("labels"),
        (1 - F.pow(F.lit(0.25), F.size(both))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(documents(spark, folder))
