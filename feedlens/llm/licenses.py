"""Licences of files: statements matched to templates, and inherited from directories.

What a file says about its licence is compared with licence statements, notices and
whole licence texts by the cosine of sparse TF-IDF vectors: every line and every
paragraph that speaks of a licence, and the whole notice at the head of the file. Files without a statement of their own take the
licence of the nearest directory above them that has a licence file, found by
joining paths. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

GNU_NOTICE = (
    "This program is free software{}you can redistribute it and/or modify it under the terms of the GNU {}General Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details. "
    "You should have received a copy of the GNU {0}General Public License along with this program. If not, see "
    "<https://www.gnu.org/licenses/>."
)
GNU_KINDS = (
    ("GPL-2.0", "", "2", "June 1991"),
    ("GPL-3.0", "", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser ", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser ", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero ", "3", "19 November 2007"),
)
APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
    "the License."
)
APACHE_REST = (
    " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or "
    'agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
    "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
    "limitations under the License."
)
#: Usual statements of common licences, by SPDX identifier.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
    ("ISC", "Released under the ISC License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Released under the CC0 1.0 licence to the public domain"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: Notices at the head of source files, and titles of licence texts.
NOTICES = (
    *((name, GNU_NOTICE.format(": ", kind, version)) for name, kind, version, _ in GNU_KINDS),
    *((name, GNU_NOTICE.format(": ", kind, version) + GNU_REST.format(kind)) for name, kind, version, _ in GNU_KINDS),
    *((name, f"GNU {kind}General Public License Version {version}, {date}") for name, kind, version, date in GNU_KINDS),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", APACHE_NOTICE + APACHE_REST),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
)
#: Whole licence texts, in files named by SPDX identifier.
TEXTS = tuple((p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")))
#: The line that names a licence by its identifier alone.
IDENTIFIERS = tuple((name, f"SPDX-License-Identifier: {name}") for name in sorted({t[0] for t in STATEMENTS + NOTICES + TEXTS}))
TEMPLATES = STATEMENTS + NOTICES + TEXTS + IDENTIFIERS
#: Every template has one of these words, so a text without them matches none.
CUE = r"(?i)licen[cs]|permission\s+is\s+hereby\s+granted|permission\s+to\s+use|redistribution\s+and\s+use|unencumbered"
#: Comments in delimiters at the head of a file.
BLOCK_COMMENTS = r"""(?s)^\s*(?:(?:#!|<\?)[^\n]*\n\s*)?(?:(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3})\s*){1,20}"""
COMMENT_MARK = r"""[ \t]*(?:/?\*+/?|//+|#+!?|--+>?|;+|%+|<!--|\"{3}|'{3}|(?i:dnl|rem)\b)"""
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
MIN_COSINE = 0.75
JOB = "licenses"


def terms_of(text: Column) -> Column:
    """Lower-case words; version numbers keep their dots, less a final zero."""
    return F.filter(
        F.transform(
            F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|\d+(?:\.\d+)*"), F.lit(0)),
            lambda t: F.regexp_replace(F.regexp_replace(t, r"(\.0)+$", ""), "^licence", "license"),
        ),
        lambda t: t != "",
    )


def statements_of(text: Column) -> Column:
    """What a text says about its licence: lines, paragraphs, and the notice at its head.

    The head is the comment that the text begins with, or the whole text if it begins
    with none. The notice goes from the head's first paragraph about a licence to its end.
    """
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(rf"^(?!{COMMENT_MARK}|\s*$)")), F.lit(True))
    remarks = F.array_join(F.when(code > 0, F.slice(lines, 1, F.greatest(code - 1, F.lit(0)).cast("int"))).otherwise(lines), "\n")
    block = F.regexp_extract(text, BLOCK_COMMENTS, 0)
    head = F.when(block != "", block).when(F.trim(remarks).rlike(r"\S"), remarks).otherwise(text)

    def paragraphs(part: Column) -> Column:
        return F.split(F.regexp_replace(part, rf"(?m)^{COMMENT_MARK}", ""), r"\n\s*\n")

    about = F.transform(paragraphs(head), lambda p: p.rlike(CUE))
    first = F.array_position(about, F.lit(True)).cast("int")
    notice = F.when(first > 0, F.array(F.array_join(F.slice(paragraphs(head), F.greatest(first, F.lit(1)), F.size(about)), "\n\n")))
    said = F.filter(F.concat(lines, paragraphs(text)), lambda p: p.rlike(CUE))
    return F.when(text.rlike(CUE), F.array_distinct(F.concat(said, F.coalesce(notice, F.array().cast("array<string>")))))


def _frequencies(units: DataFrame, keys: list[str]) -> DataFrame:
    """Term frequencies of each distinct statement."""
    return units.select(*keys, F.explode("terms").alias("term")).groupBy(*keys, "term").count()


def match_statements(statements: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The most similar template of each distinct statement: (key, licence, cosine).

    ``statements`` has a ``key`` for each distinct list of ``terms``. Inverse document
    frequencies count every distinct statement and template. Statements below
    ``min_cosine`` are left out; ties go to the first name.
    """
    spark = statements.sparkSession
    rows = [(k, *template) for k, template in enumerate(TEMPLATES)]
    templates = spark.createDataFrame(rows, "template int, licence string, statement string")
    theirs = _frequencies(templates.withColumn("terms", terms_of(F.col("statement"))), ["licence", "template"])
    own = stored(_frequencies(statements.dropDuplicates(["key"]), ["key"]), JOB)
    seen = own.select("term").unionAll(theirs.select("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_units = own.select("key").distinct().count() + len(TEMPLATES)
    idf = stored(seen.select("term", (F.log((1 + n_units) / (1 + F.col("df"))) + 1).alias("idf")), JOB)
    weight = F.col("count") * F.col("idf")

    def weighted(units: DataFrame, keys: list[str], name: str) -> DataFrame:
        norm = F.sqrt(F.sum(F.col("weight") ** 2).over(W.partitionBy(*keys)))
        return units.join(idf, "term").withColumn("weight", weight).select(*keys, "term", (F.col("weight") / norm).alias(name))

    right = stored(weighted(theirs, ["licence", "template"], "b"), JOB)
    return (
        weighted(own, ["key"], "a")
        .join(right, "term")
        .groupBy("key", "licence", "template")
        .agg(F.sum(F.col("a") * F.col("b")).alias("cosine"))
        .where(F.col("cosine") >= min_cosine)
        .groupBy("key")
        .agg(F.min(F.struct((-F.round("cosine", 9)).alias("less"), "licence")).alias("best"))
        .select("key", "best.licence", (-F.col("best.less")).alias("cosine"))
    )


def file_licenses(
    files: DataFrame, path_col: str = "path", text_col: str = "text", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """The licence of every file, its own or inherited.

    Returns ``path``, ``licence``, ``cosine`` and ``found_in``, the path of the file
    that states it; all but ``path`` are null where no licence applies. There
    is one row for each distinct path. A file's own statement wins; of several, the most
    similar, then the first name. Otherwise the nearest directory on the way to the root with a
    licence file (LICENSE, COPYING and the like) decides. Null texts state nothing, null
    paths are left out, and other columns are ignored.
    """
    path = F.col("path")
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).where(path.isNotNull())
    said = rows.where(F.col("text").rlike(CUE)).select("path", F.explode(statements_of(F.col("text"))).alias("statement"))
    terms = said.select("path", terms_of(F.col("statement")).alias("terms"))
    stated = stored(terms.select("path", F.md5(F.array_join("terms", " ")).alias("key"), "terms"), JOB)
    known = stored(match_statements(stated, min_cosine), JOB)
    own = stored(
        stated.select("path", "key").join(known, "key")
        .groupBy("path")
        .agg(F.min(F.struct((-F.col("cosine")).alias("less"), "licence")).alias("best"))
        .select("path", "best.licence", (-F.col("best.less")).alias("cosine")),
        JOB,
    )
    name = F.substring_index("path", "/", -1)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    of_folders = stored(
        own.where(name.rlike(LICENCE_FILE))
        .groupBy(folder.alias("folder"))
        .agg(F.min(F.struct((-F.col("cosine")).alias("less"), "licence", "path")).alias("best"))
        .select("folder", "best.licence", (-F.col("best.less")).alias("cosine"), F.col("best.path").alias("found_in")),
        JOB,
    )
    paths = stored(rows.select("path").distinct(), JOB)
    steps = F.split(folder, "/")
    above = paths.join(own, "path", "left_anti").select(
        "path", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"), steps.alias("steps")
    )
    inherited = (
        above.select("path", "depth", F.array_join(F.slice("steps", 1, F.col("depth")), "/").alias("folder"))
        .join(of_folders, "folder")
        .groupBy("path")
        .agg(F.max(F.struct("depth", "licence", "cosine", "found_in")).alias("nearest"))
        .select("path", "nearest.licence", "nearest.cosine", "nearest.found_in")
    )
    found = stored(own.withColumn("found_in", path).unionByName(inherited), JOB)
    return paths.join(found, "path", "left")
