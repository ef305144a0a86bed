"""Licences of files: TF-IDF cosine to templates, then inheritance from directories.

Everything is DataFrame expressions. Each line of each text is compared, and the whole text
of licence files. Document frequencies are counted over all texts, for the words that occur
in templates; other words weigh like the rarest of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import settle

# Notices by which files state common licences, with their SPDX identifiers.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
LICENCE_FILE = "(?i)^(licen[cs]e|copying|notice)(\\.(txt|md|rst))?$"
MIN_COSINE = 0.8
_WORD = "[\\p{L}\\p{N}]+"


def default_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(sorted(TEMPLATES.items()), "licence string, template string")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def stated_licences(files: DataFrame, templates: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """(doc_id, licence, cosine) for each file with a line, or as a licence file a whole text, like a template.

    A file that states several has the one with the highest cosine, of equal ones the first
    by name. ``templates`` (licence, template) is small, and is broadcast.
    """
    known = templates.select("licence", F.explode(_words(F.col("template"))).alias("word")).groupBy("licence", "word").agg(F.count("*").alias("times"))
    vocabulary = sorted(r[0] for r in known.select("word").distinct().collect())  # of the templates alone
    listed = F.array(*[F.lit(w) for w in vocabulary])
    total = files.count()
    seen = files.select(F.explode(F.array_intersect(_words(F.col("text")), listed)).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    weights = settle(known.select("word").distinct().join(F.broadcast(seen), "word", "left").select("word", (F.log((F.lit(total) + 1) / (F.coalesce("texts", F.lit(0)) + 1)) + 1).alias("weight")))
    rarest = weights.agg(F.max("weight")).first()[0] or 1.0
    known = known.join(F.broadcast(weights), "word").withColumn("value", F.col("times") * F.col("weight"))
    norms = known.groupBy("licence").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"))
    known = settle(known.join(norms, "licence").select("licence", "word", (F.col("value") / F.col("norm")).alias("part")))
    needed = "(?i)(?<![\\p{L}\\p{N}])(" + "|".join(_needed_words(known, cosine)) + ")(?![\\p{L}\\p{N}])"

    lines = F.split("text", "\n")
    units = F.when(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE), F.concat(lines, F.array("text"))).otherwise(lines)
    parts = (files.where(F.col("text").rlike(needed)).select("doc_id", F.posexplode(units).alias("unit", "line"))
             .where(F.col("line").rlike(needed)).select("doc_id", "unit", _words(F.col("line")).alias("words")))
    words = (parts.select("doc_id", "unit", F.explode("words").alias("word")).groupBy("doc_id", "unit", "word").agg(F.count("*").alias("times"))
             .join(F.broadcast(weights), "word", "left").withColumn("value", F.col("times") * F.coalesce("weight", F.lit(rarest))))
    words = settle(words.select("doc_id", "unit", "word", "value"))
    length = words.groupBy("doc_id", "unit").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"))
    near = (words.join(F.broadcast(known), "word").groupBy("doc_id", "unit", "licence").agg(F.sum(F.col("value") * F.col("part")).alias("dot"))
            .join(length, ["doc_id", "unit"]).withColumn("cosine", F.col("dot") / F.col("norm")).where(F.col("cosine") >= cosine))
    best = F.max(F.struct(F.round("cosine", 9).alias("cosine"), F.transform(F.split("licence", ""), lambda c: -F.ascii(c)).alias("order"), "licence")).alias("best")
    return near.groupBy("doc_id").agg(best).select("doc_id", "best.licence", "best.cosine")


def _needed_words(known: DataFrame, cosine: float) -> list[str]:
    """Words of which a text must have one to reach ``cosine`` with any template.

    Without the heaviest words of a template, what is left of its unit vector has a length
    below ``cosine``, and so has any product with it.
    """
    parts: dict[str, list[tuple[float, str]]] = {}
    for row in known.collect():  # the templates' own words
        parts.setdefault(row["licence"], []).append((row["part"], row["word"]))
    needed = set()
    for words in parts.values():
        left = 1.0
        for part, word in sorted(words, reverse=True):
            if left < cosine**2:
                break
            needed.add(word)
            left -= part**2
    return sorted(needed)


def file_licences(files: DataFrame, templates: DataFrame | None = None, cosine: float = MIN_COSINE) -> DataFrame:
    """The licence of each row of ``files`` (doc_id, path, text; other columns are ignored).

    A file has the licence that it states, else that of the licence file in its directory or
    the nearest one above. Returns doc_id, path, licence, cosine (null if inherited) and
    inherited_from (the directory; null if stated). Files without a licence have nulls, as
    have null texts outside a licensed directory; a null path inherits nothing. Where a
    directory has several licence files, the first licence by name holds.
    """
    templates = default_templates(files.sparkSession) if templates is None else templates
    rows = files.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("path").cast("string").alias("path"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    stated = settle(stated_licences(rows, templates, cosine))
    placed = rows.select("doc_id", "path", F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).when(F.col("path").isNotNull(), F.lit("")).alias("folder"))
    given = settle(placed.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)).join(stated, "doc_id").groupBy("folder").agg(F.min("licence").alias("licence")))
    # each different folder once: its own path and those above it, the top ("") last
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))
    folders = placed.select("folder").where("folder is not null").distinct().select("folder", F.explode(above).alias("at")).select("folder", "at.depth", "at.above")
    inherited = settle(folders.join(given.withColumnRenamed("folder", "above"), "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "licence")).alias("near"))
                       .select("folder", F.col("near.above").alias("inherited_from"), F.col("near.licence").alias("given")))
    return (placed.join(stated, "doc_id", "left").join(inherited, "folder", "left")
            .select("doc_id", "path", F.coalesce("licence", "given").alias("licence"), "cosine", F.when(F.col("licence").isNull(), F.col("inherited_from")).alias("inherited_from")))
