"""Which licence each file of a source tree is under, in Spark's own functions only.

Each passage of a file that speaks of licensing is compared with known notices by the cosine
of sparse TF-IDF vectors, and the best match counts.  Full licence texts are known by their
titles.  Files without wording of their own take the licence of the nearest directory
above them that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU_HEADER = (
    "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)

#: Notices by which works declare common licences, sentences of standard headers and the titles
#: of full licence texts; a licence may have several.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", _GNU_HEADER.format("This program", "General Public License", "3")),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", _GNU_HEADER.format("This program", "General Public License", "2")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", _GNU_HEADER.format("This library", "Lesser General Public License", "3")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", _GNU_HEADER.format("This library", "Lesser General Public License", "2.1")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", _GNU_HEADER.format("This program", "Affero General Public License", "3")),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
)

# Passages that speak of licensing; all others say nothing about it.
WORDING = r"(?i)licen[cs]|permission|permitted|redistribut|public domain|gnu general|creative commons"
# Where a sentence ends that may run over several lines: at its stop or at a line without words.
SENTENCE_END = r"[.;]\s+|\n[^\p{L}\p{N}\n]*(?=\n)"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
THRESHOLD = 0.6


def _words(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[\p{N}]+)*"), F.lit(0))


def _passages(text: Column) -> Column:
    """The words of each passage on licensing: single lines, adjacent lines and whole sentences."""
    lines = F.split(text, "\n")
    adjacent = F.split(F.array_join(F.transform(lines, lambda line: F.when(line.rlike(WORDING), line).otherwise("")), "\n"), "\n\n+")
    found = F.filter(F.concat(lines, adjacent, F.split(text, SENTENCE_END)), lambda passage: passage.rlike(WORDING))
    return F.array_distinct(F.transform(found, lambda passage: F.array_join(_words(passage), " ")))


def _terms(text: Column) -> Column:
    """The words of a text, each also together with the next one."""
    words = _words(text)
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))


def _weighted(texts: DataFrame, key: str, idf: DataFrame) -> DataFrame:
    """Unit-length TF-IDF vectors as rows (key, term, weight)."""
    counted = texts.select(key, F.explode(_terms(F.col("notice"))).alias("term")).groupBy(key, "term").count()
    weighted = counted.join(idf, "term").withColumn("weight", F.col("count") * F.col("idf"))
    norms = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighted.join(norms, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def notice_table(spark: SparkSession) -> DataFrame:
    """The built-in notices as (license, notice)."""
    return spark.createDataFrame(NOTICES, "license string, notice string")


def _scored_notices(wording: DataFrame, notices: DataFrame) -> DataFrame:
    """The best licence of each distinct wording with enough likeness: (notice, license, score)."""
    known = notices.filter("notice is not null").withColumn("known", F.xxhash64("license", "notice"))
    # How rare a term is follows from all files; equal wordings are compared only once.
    distinct = wording.groupBy("notice").agg(F.count(F.lit(1)).alias("files"))
    seen = distinct.select("files", F.explode(F.array_distinct(_terms(F.col("notice")))).alias("term"))
    spoken = known.select(F.lit(1).alias("files"), F.explode(F.array_distinct(_terms(F.col("notice")))).alias("term"))
    total = distinct.agg(F.coalesce(F.sum("files"), F.lit(0)).alias("total"))
    idf = (
        seen.union(spoken).groupBy("term").agg(F.sum("files").alias("df")).crossJoin(F.broadcast(total))
        .select("term", (F.log((F.col("total") + 1) / F.col("df") + 1) + 1).alias("idf"))
    )
    own = _weighted(distinct, "notice", idf)
    theirs = _weighted(known.select("known", "notice"), "known", idf).withColumnRenamed("weight", "known_weight")
    return (
        own.join(theirs, "term")
        .groupBy("notice", "known")
        .agg(F.sum(F.col("weight") * F.col("known_weight")).alias("score"))
        .filter(F.col("score") >= THRESHOLD)
        .join(known.select("known", "license"), "known")
        .groupBy("notice")
        .agg(F.max(F.struct("score", "license")).alias("best"))
        .select("notice", "best.license", F.round("best.score", 9).alias("score"))
    )


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, notices: DataFrame) -> DataFrame:
    """Per file: path, ``license``, ``score`` and ``found_in``.

    ``files`` has path and text, ``notices`` license and notice.  ``found_in`` is the path of
    the file itself or the directory whose licence file decided.  A file without licence has
    null in all three; so has one with null path and no wording.  Passages are read wherever
    they stand in a file, and the best match of a file counts.  Among equal scores the last licence by name wins; of several
    licence files in a directory, the best match.  Repeated rows stay; other columns are
    ignored.
    """
    # Most texts have no such passage and need not be split.
    spoken = F.when(F.col("text").rlike(WORDING), F.array_join(_passages(F.col("text")), "\n"))
    wording = files.select("path", F.nullif(spoken, F.lit("")).alias("wording"))
    passages = wording.filter("wording is not null").select("wording", F.explode(F.split("wording", "\n")).alias("notice"))
    scored = (
        passages.distinct()
        .join(_scored_notices(passages.select("notice"), notices), "notice")
        .groupBy("wording")
        .agg(F.max(F.struct("score", "license")).alias("best"))
        .select("wording", "best.*")
    )
    own = wording.join(scored, "wording", "left").select("path", "license", "score", _directory(F.col("path")).alias("directory"))

    deciding = (
        own.filter(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE) & F.col("license").isNotNull())
        .groupBy(F.col("directory").alias("above"))
        .agg(F.max(F.struct("score", "license")).alias("given"))
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    nearest = (
        own.select("directory").distinct().filter("directory is not null")
        .select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(deciding, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("nearest"))
    )
    inherited = F.col("license").isNull()
    return own.join(nearest, "directory", "left").select(
        "path",
        F.coalesce("license", "nearest.given.license").alias("license"),
        F.coalesce("score", "nearest.given.score").alias("score"),
        F.when(inherited, F.col("nearest.above")).otherwise(F.col("path")).alias("found_in"),
    )
