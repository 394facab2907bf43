"""Finds the licence of every file of a source tree, from its own notice or from the nearest directory above.

Everything in a file that may state a licence (a sentence, a paragraph, the comment it opens with, or the
whole file) is compared with the wordings of known licences by the cosine of their TF-IDF vectors. Vectors are rows
of (notice, term), so only terms that occur are joined, and a notice that many files carry is compared once.
A file that states no licence inherits that of the nearest licence file on the path to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.licence_texts import TEMPLATES
from churnwise.session import materialize

THRESHOLD = 0.75
COMMON = 0.05  # share of notices below which all terms weigh alike, so that a holder's name can't outweigh the licence
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
STATES = r"licen[cs]|public domain|permission|redistribution|cc0|copyright"
COMMENT = r"^\s*(#|//|/?\*|--|;|$)"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\..*)?$"


def notices(text: Column) -> Column:
    """The parts of a lower-case text that may state a licence, each as its terms joined by spaces."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(COMMENT)), False)
    opening = F.array_join(F.slice(lines, 1, F.when(code > 0, code - 1).otherwise(F.size(lines)).cast("int")), "\n")
    parts = F.concat(F.split(text, r"\n|[.!?](?=\s|$)"), F.split(text, r"\n[ \t\r#/*;-]*\n"), F.array(opening, text))
    stating = F.filter(F.array_distinct(parts), lambda part: part.rlike(STATES))
    return F.array_distinct(F.transform(stating, lambda part: F.array_join(F.regexp_extract_all(part, F.lit(TERM), F.lit(0)), " ")))


def weighted_terms(texts: DataFrame) -> DataFrame:
    """Unit TF-IDF vectors of different notices (``notice``, an id, and ``words``), as ``notice``, ``term`` and ``weight``."""
    terms = materialize(texts.select("notice", F.explode(F.split("words", " ")).alias("term")).groupBy("notice", "term").agg(
        F.count("*").alias("uses")), "notice-terms")
    total = terms.select("notice").distinct().count()
    # Terms in a fixed share of all notices are at most as many as the terms of 1 / COMMON average notices.
    common = F.broadcast(terms.groupBy("term").agg(F.count("*").alias("holders")).where(F.col("holders") >= COMMON * total))
    idf = F.log(1 + F.coalesce(total / F.col("holders"), F.lit(1 / COMMON)))
    values = terms.join(common, "term", "left").select("notice", "term", ((1 + F.log("uses")) * idf).alias("value"))
    lengths = values.groupBy("notice").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    return values.join(lengths, "notice").select("notice", "term", (F.col("value") / F.col("length")).alias("weight"))


def stated_licences(texts: DataFrame, templates: dict[str, list[str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """``path``, ``licence`` and ``similarity`` of the best notice in each text that has one (``path``, ``text``)."""
    wordings = [(name, text.lower()) for name, texts in templates.items() for text in (*texts, f"SPDX-License-Identifier: {name}")]
    known = texts.sparkSession.createDataFrame(wordings, "licence string, text string").select(
        "licence", F.array_join(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), " ").alias("words")).withColumn("notice", F.md5("words"))
    lower = F.lower("text")
    stated = materialize(texts.where(lower.rlike(STATES)).select("path", F.explode(notices(lower)).alias("words")).where(
        "words != ''").withColumn("notice", F.md5("words")), "notices")
    different = stated.select("notice", "words").unionByName(known.select("notice", "words")).groupBy("notice").agg(F.first("words").alias("words"))
    weights = materialize(weighted_terms(different), "notice-weights")
    wanted = F.broadcast(weights.join(F.broadcast(known.select("notice", "licence")), "notice").select(
        F.col("notice").alias("wording"), "licence", "term", F.col("weight").alias("wanted")))
    scores = weights.join(wanted, "term").groupBy("notice", "wording", "licence").agg(
        F.round(F.sum(F.col("weight") * F.col("wanted")), 6).alias("similarity"))
    best = scores.where(F.col("similarity") >= threshold).groupBy("notice").agg(F.max(F.struct("similarity", "licence")).alias("best"))
    return stated.select("path", "notice").join(best, "notice").groupBy("path").agg(F.max("best").alias("best")).select(
        "path", "best.licence", "best.similarity")


def folder(path: str) -> Column:
    """The directory of a path, the root being an empty string."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def find_licences(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Licence of every file (``path``, ``text``; other columns are ignored).

    Returns each path once, with ``licence``, ``similarity`` and ``stated_in``: the file itself, or the licence
    file it inherits from. All three are null where neither states one. Null and empty texts state
    nothing; files without a path are dropped; where a path repeats, its best notice counts.
    """
    files = files.where(F.col("path").isNotNull()).select("path", "text")
    stated = stated_licences(files, templates, threshold)
    own = files.select("path").distinct().join(stated, "path", "left")
    grants = own.where(F.col("licence").isNotNull() & F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE)).groupBy(
        folder("path").alias("above")).agg(F.max(F.struct("similarity", "licence", "path")).alias("grant"))
    # Directories are fewer than files: each finds its nearest grant once.
    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    folders = own.select(folder("path").alias("folder")).distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    inherited = folders.join(grants, "above").groupBy("folder").agg(F.max_by("grant", F.length("above")).alias("grant"))
    found = own.withColumn("folder", folder("path")).join(inherited, "folder", "left")
    itself = F.col("licence").isNotNull()
    return found.select(
        "path", F.coalesce("licence", "grant.licence").alias("licence"),
        F.when(itself, F.col("similarity")).otherwise(F.col("grant.similarity")).alias("similarity"),
        F.when(itself, F.col("path")).otherwise(F.col("grant.path")).alias("stated_in"))
