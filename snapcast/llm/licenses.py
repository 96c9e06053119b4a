"""Licences of files, from their own statements or the nearest directory that has one.

Lines, paragraphs and comments that speak of a licence or copyright, anywhere in a file, are
compared with template wordings and whole licences by the cosine of their TF-IDF weights;
so is the file as a whole. An SPDX tag names its licence itself. A file without a statement
of its own takes the licence of the closest directory above it that holds a licence file
(LICENSE, COPYING, ...).

- Null or empty texts have no statement. A null path has no directory.
- Repeated rows each get a row. Among equally close statements the higher cosine wins,
  then the licence first in the alphabet.
- Extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: GNU licences: SPDX licence identifier, name, short name, version, date.
GNU = (
    ("AGPL-3.0", "GNU Affero General Public License", "AGPL", "3", "19 November 2007"),
    ("GPL-1.0", "GNU General Public License", "GPL", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "GPL", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "GPL", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "LGPL", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "LGPL", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "LGPL", "3", "29 June 2007"),
)
GNU_WORDINGS = (
    "{name} Version {version}, {date}",
    "This work is licensed under the {name}, version {version}.",
    "Licensed under the {short} version {version}.",
    "Licensed under the {short}v{version}.",
    "You can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License, or any later version.",
    "You can redistribute it and/or modify it under the terms of the {name} version {version} as published by the Free Software Foundation.",
)
#: Usual wordings of licence statements and whole licences, by SPDX licence identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under the Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-SA-4.0", "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("ISC", "Released under the ISC License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((licence, wording.format(name=name, short=short, version=version, date=date))
      for licence, name, short, version, date in GNU for wording in GNU_WORDINGS),
    *((file.stem, file.read_text("utf-8")) for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))),
)
CUE = r"(?i)licen[sc]e|copyright|permission is hereby|redistribut|SPDX"
TAG = r"(?i)SPDX-License-Identifier:\s*+(?!NONE\b|NOASSERTION\b)(\(*[a-z0-9][a-z0-9.+-]*[a-z0-9+]\)*(?:\x20+(?:AND|OR|WITH)\x20+\(*[a-z0-9][a-z0-9.+-]*[a-z0-9+]\)*)*+)"
#: Neighbouring comment lines, or one comment over several lines.
COMMENT = r"(?m)/\*(?:(?!/\*|\*/)[\s\S])*+\*/|(?:^[\x20\t]*+(?://|\*|#|;|--|%)[^\n]*+(?:\n|\z))++"
#: Lines without a letter or digit part paragraphs, also within comments.
GAP = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.[a-z]+)?$"


def _terms(statements: DataFrame) -> DataFrame:
    """(key, term, n) for each term of the statements (key, statement)."""
    text = F.regexp_replace(F.lower("statement"), r"(?<![\d.])(\d+)\.0(?![\d.]*\d)", "$1")  # version 2.0 is version 2
    words = F.regexp_extract_all(text, F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*+"), F.lit(0))
    return statements.select("key", F.explode(words).alias("term")).groupBy("key", "term").agg(F.count("*").alias("n"))


def match_statements(statements: DataFrame, least: float = 0.7) -> DataFrame:
    """(key, licence, score): the closest template of each of the ``statements`` (key, statement) that
    has one with a cosine of ``least`` or more; ``key`` is the statement's SHA-256.

    Each distinct statement moves once, to the task of its key. Its terms and its products with
    all templates are counted there and never move.
    """
    spark = statements.sparkSession
    statements = statements.groupBy("key").agg(F.min("statement").alias("statement"))
    templates = spark.createDataFrame(TEMPLATES, "licence string, statement string").withColumn("template", F.sha2("statement", 256))
    named = templates.select("template", "licence")
    posted = _terms(templates.select(F.col("template").alias("key"), "statement")).withColumnRenamed("key", "template")
    # Terms weigh by how few licences have them, however many wordings a licence has.
    licences = len({licence for licence, _ in TEMPLATES})
    idf = posted.join(named, "template").groupBy("term").agg((F.log((1 + licences) / (1 + F.count_distinct("licence"))) + 1).alias("idf"))
    rare = F.log(F.lit(1.0 + licences)) + 1  # of terms that no template has
    posted = posted.join(idf, "term").select("template", "term", (F.col("n") * F.col("idf")).alias("there")).checkpoint()
    norms = posted.groupBy("template").agg(F.sqrt(F.sum(F.col("there") ** 2)).alias("template_norm"))
    # The templates are a fixed list of a few thousand terms.
    terms = _terms(statements).join(F.broadcast(idf), "term", "left").select(
        "key", "term", (F.col("n") * F.coalesce("idf", rare)).alias("here"))
    own = terms.groupBy("key").agg(F.sqrt(F.sum(F.col("here") ** 2)).alias("norm"))
    both = terms.join(F.broadcast(posted), "term").groupBy("key", "template").agg(F.sum(F.col("here") * F.col("there")).alias("dot"))
    scored = both.join(own, "key").join(F.broadcast(norms), "template").withColumn(
        "score", F.round(F.col("dot") / (F.col("norm") * F.col("template_norm")), 12)).where(F.col("score") >= least)
    tag = F.regexp_replace(F.regexp_extract("statement", TAG, 1), r"(?i)(?:-only|-or-later|\+)(?![a-z0-9.+-])", "")
    tagged = statements.select("key", F.lit(1.0).alias("score"), tag.alias("licence")).where("licence != ''")
    best = scored.join(F.broadcast(named), "template").select("key", "score", "licence").union(tagged).groupBy("key").agg(
        F.min(F.struct((-F.col("score")).alias("s"), "licence")).alias("b"))
    return best.select("key", "b.licence", (-F.col("b.s")).alias("score"))


def directory(path: Column) -> Column:
    """The directory of a path, '' at the top."""
    return F.regexp_replace(path, "(^|/)[^/]*$", "")


def licence_of_files(files: DataFrame, least: float = 0.7) -> DataFrame:
    """(path, licence, score, found) for each of ``files`` (path, text): ``found`` is 'own' for a
    statement in the file, 'directory' for one inherited, null without either."""
    is_licence_file = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    parts = F.concat(F.split("text", "\n"), F.split("text", GAP), F.regexp_extract_all("text", F.lit(COMMENT), F.lit(0)), F.array("text"))
    said = F.when(is_licence_file | F.col("text").rlike(CUE), F.array_distinct(F.transform(
        F.filter(parts, lambda part: part.rlike(CUE) | (is_licence_file & (part == F.col("text")))), F.trim)))
    lines = files.select("path", is_licence_file.alias("shared"), F.explode(said).alias("statement"))
    # Found twice, once for the texts and once for who says them, so that no text is stored in between.
    lines = lines.withColumn("key", F.sha2("statement", 256))
    matched = lines.drop("statement").distinct().join(match_statements(lines.select("key", "statement"), least), "key")
    own = matched.groupBy("path", "shared").agg(F.min(F.struct((-F.col("score")).alias("s"), "licence")).alias("b")).select(
        "path", "shared", "b.licence", (-F.col("b.s")).alias("score")).checkpoint()
    offers = own.where("shared").groupBy(directory(F.col("path")).alias("above")).agg(
        F.min(F.struct((-F.col("score")).alias("s"), "licence")).alias("offer"))
    paths = files.select("path").join(own.drop("shared"), "path", "left")
    # Each distinct directory looks upward once, whatever the number of its files.
    steps = F.split("folder", "/")
    upward = paths.where("licence is null and path is not null").select(directory(F.col("path")).alias("folder")).distinct().select(
        "folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
            n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))).alias("a")).select("folder", "a.depth", "a.above")
    nearest = upward.join(offers, "above").groupBy("folder").agg(F.max_by("offer", "depth").alias("offer"))
    return paths.withColumn("folder", directory(F.col("path"))).join(nearest, "folder", "left").select(
        "path", F.coalesce("licence", "offer.licence").alias("licence"), F.coalesce("score", -F.col("offer.s")).alias("score"),
        F.when(F.col("licence").isNotNull(), "own").when(F.col("offer").isNotNull(), "directory").alias("found"))
