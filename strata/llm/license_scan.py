"""License phrases and notices in text, found by diagonal voting.

The rolling hashes of all word pairs of a text are joined to the positions of the same
pairs in license templates. A pair at word ``p`` of the text and word ``q`` of a template
votes for the diagonal ``p - q``, the place where the template would begin. A short phrase
stands where all its pairs agree on one diagonal. For a notice, votes of neighbouring
diagonals are merged, as words may have been added or left out; the merged span counts if
it holds most of the notice and isn't much longer.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.common import read_table

#: Phrases that name a license, and the label each gives.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)
#: Further phrases and notices, found by the same votes.
NOTICES = (
    ("cc-by-nc", "cc by nc"),
    ("cc-by-sa", "cc by sa"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            "by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
)
#: Least share of a notice's word pairs, and the words by which two neighbours may differ.
LEAST_SHARE = 0.7
NEIGHBOUR = 4

_NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII digits and letters (in lower case) and of all non-ASCII characters."""
    low = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(low, _NOT_WORDS), "")


def word_pairs(hashes: str) -> Column:
    """The hash of each word with the next, from the array column of all words' hashes."""
    n = F.greatest(F.size(hashes) - 1, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(2), n), lambda a, b: F.xxhash64(a, b))


def template_pairs(spark: SparkSession) -> DataFrame:
    """``pair, template, q, pairs, label, base, whole`` for each word pair of each template."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(i < len(PHRASES)).alias("base"))
            for i, (label, text) in enumerate(PHRASES + NOTICES)]
    hashed = spark.range(1).select(F.inline(F.array(*rows))).withColumn("hashes", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)))
    return hashed.select("template", "label", "base", (F.size("hashes") - 1).alias("pairs"), F.posexplode(word_pairs("hashes")).alias("q", "pair")).withColumn("whole", F.col("pairs") < 6)


def license_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for every
    row of ``docs (doc_id, text)``.

    ``n_base`` counts the places of the phrases, ``first_word`` and ``last_word`` are the
    outermost places (null without any), ``score`` is the largest share of a template that
    was found, 0 without a label. A null text is empty; rows that repeat are reported each.
    """
    hashed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    # Place 0 holds no pair: it carries each row through the join, whatever else matches.
    nothing = F.array(F.lit(None).cast("long"))
    pairs = hashed.select("doc_id", "row_key", F.size("hashes").cast("long").alias("n_words"), F.posexplode(F.concat(nothing, word_pairs("hashes"))).alias("place", "pair"))
    # The templates are the constants above, so their size has a bound.
    votes = (pairs.join(F.broadcast(template_pairs(docs.sparkSession)), "pair", "left")
             .filter((F.col("place") == 0) | F.col("template").isNotNull())
             .withColumn("diagonal", F.col("place") - 1 - F.col("q")))
    row = ["doc_id", "row_key"]
    diagonals = votes.groupBy(*row, "template", "diagonal").agg(
        F.max("n_words").alias("n_words"), F.count_if(F.col("place") == 0).alias("rows"), F.collect_set("q").alias("found"),
        *(F.first(c).alias(c) for c in ("label", "base", "whole", "pairs")))
    near = Window.partitionBy(*row, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("whole") | (F.col("diagonal") - F.lag("diagonal").over(near) > NEIGHBOUR), F.lit(True))
    merged = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(near))
              .groupBy(*row, "template", "span").agg(
                  F.max("n_words").alias("n_words"), F.sum("rows").alias("rows"), F.min("diagonal").cast("long").alias("begins"),
                  (F.size(F.array_distinct(F.flatten(F.collect_list("found")))) / F.first("pairs")).alias("share"),
                  (F.max("diagonal") - F.min("diagonal")).alias("shift"), *(F.first(c).alias(c) for c in ("label", "base", "whole", "pairs"))))
    holds = F.when(F.col("whole"), F.col("share") == 1).otherwise((F.col("share") >= LEAST_SHARE) & (F.col("shift") <= F.col("pairs") / 2))
    base = holds & F.col("base")
    listed = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return (merged.groupBy(*row).agg(
                F.max("n_words").alias("n_words"), F.sum("rows").alias("rows"), F.count_if(base).alias("n_base"),
                F.min(F.when(base, F.col("begins"))).alias("first_word"), F.max(F.when(base, F.col("begins"))).alias("last_word"),
                listed(F.when(base, F.col("label"))).alias("base_labels"), listed(F.when(holds, F.col("label"))).alias("labels"),
                F.coalesce(F.max(F.when(holds, F.col("share"))), F.lit(0.0)).alias("score"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows")))).drop("row_key", "rows", "copy"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The license report of every document."""
    return license_report(read_table(spark, tables, "documents"))
