"""Finding license notices by diagonal voting.

Every pair of neighbouring words of a document is joined with the word pairs
of license templates.  A match votes for the diagonal "document position minus
template position"; a template that occurs word for word collects all its
votes on one diagonal, and one with words added or left out on neighbouring
diagonals, which are merged and then verified by coverage and length.

Everything runs on DataFrame functions.  The template table is a constant of
this module, so its broadcast doesn't grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

# Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]

# Openings of well-known license notices, with their labels.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this work is licensed under the gnu general public license", "gpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu", "gpl"),
    ("subject to the terms of the mozilla public license", "mpl"),
    ("this work is licensed under a creative commons attribution", "cc-by"),
]

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_COVERAGE = 0.75
NEIGHBOURS = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def template_pairs(spark: SparkSession) -> DataFrame:
    """One row per word pair: ``template, label, exact, pairs, at, one, other``."""
    rows = []
    for template, (phrase, label) in enumerate(PHRASES + NOTICES):
        words = phrase.split(" ")
        rows += [(template, label, template < len(PHRASES), len(words) - 1, at, words[at], words[at + 1])
                 for at in range(len(words) - 1)]
    return spark.createDataFrame(rows, "template int, label string, exact boolean, pairs int, at int, one string, other string")


def scan_licenses(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """License labels of every document.

    Returns one row per document: ``doc_id, n_words``; ``n_base``, the number
    of places where a phrase of ``PHRASES`` stands, ``first_word`` and
    ``last_word``, the smallest and largest of them (word positions from 0,
    null without any), ``base_labels``; ``labels`` (those, and the labels of
    notices covered by at least ``least_coverage``) and ``score``, the best
    coverage found.  Labels are distinct, sorted and joined by commas.

    A-Z is lower-cased; words are runs of digits, letters and non-ASCII
    characters.  Null and empty texts have no words, empty labels and score 0.
    Rows that repeat an id are scanned each for itself.
    """
    words = F.regexp_extract_all(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("copy"), words.alias("words"))
    pairs = rows.where(F.size("words") > 1).select("doc_id", "copy", F.posexplode(F.arrays_zip(
        F.slice("words", F.lit(1), F.size("words") - 1).alias("one"), F.slice("words", F.lit(2), F.size("words") - 1).alias("other"))))
    templates = template_pairs(docs.sparkSession).withColumn("hash", F.xxhash64("one", "other"))
    hits = (pairs.withColumn("hash", F.xxhash64("col.one", "col.other")).join(F.broadcast(templates), "hash")
            .where((F.col("col.one") == F.col("one")) & (F.col("col.other") == F.col("other"))))

    # Votes as a bit per template position: a repeated row or pair counts once.
    document = ["doc_id", "copy"]
    template = [*document, "template", "label", "exact", "pairs"]
    votes = (hits.groupBy(*template, (F.col("pos") - F.col("at")).alias("diagonal"))
             .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("matched"),
                  F.min("pos").alias("first"), F.max("pos").alias("last"))
             .where(~F.col("exact") | (F.bit_count("matched") == F.col("pairs"))))
    along = Window.partitionBy(*template).orderBy("diagonal")
    # A diagonal with a third of the pairs also has those of its neighbours, however few they are.
    votes = (votes.withColumn("near", F.bit_or("matched").over(along.rangeBetween(-NEIGHBOURS, NEIGHBOURS)))
             .where(F.bit_count("matched") * 3 >= F.col("pairs")))
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS)
    spans = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("apart").over(along))
             .groupBy(*template, "span")
             .agg(F.bit_or("near").alias("matched"), F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("coverage", F.bit_count("matched") / F.col("pairs"))
             .where((F.col("coverage") >= least_coverage) & (F.col("last") - F.col("first") < 1.5 * F.col("pairs"))))
    found = spans.groupBy(*document).agg(
        F.count(F.when(F.col("exact"), 1)).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"))
    found = found.select(F.col("doc_id").alias("found_id"), F.col("copy").alias("found_copy"),
                         "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    return (rows.select(*document, F.size("words").cast("long").alias("n_words"))
            .join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("copy") == F.col("found_copy")), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of all ``documents``."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
