"""Find license notices in documents.

Texts and notice templates are compared as three-word shingles. Shingles that
no template has cannot match and are left out first. Overlapping windows, for
each class of template lengths, then get one MinHash per band; a template is
retrieved where any band agrees, and kept if the window holds enough of its
shingles exactly.

A notice lies whole in one of the windows of its class, which are twice as
long as the class's longest template and start at every half. A window with
the needed share of a template is thus similar to it by 0.19 or more, and
``BANDS`` bands of one value each find it with probability 0.998.

Some licenses share most of their text. A template that another license's text
nearly holds counts only with half of the shingles that the other lacks, and
one that lies whole in another license's text only where that is not found.

All work is DataFrame expressions. Defined cases: null and blank texts have no
notice; case and punctuation are ignored; templates with fewer than three
words are one shingle; rows that share an id but not a text are told apart;
an empty table gives an empty result.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from koinonia.llm.common import let

SHINGLE = 3
BANDS = 32
# Percent of a template's shingles that a notice must have.
NEEDED = 80
# Shingles of templates that are looked for in one scan; more are scanned in turns.
TOGETHER = 20_000

# Common notices as they stand in texts, by SPDX identifier where there is one.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal.",
    "all-rights-reserved": "All rights reserved.",
}


_GNU_HEADER = """{it} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
_GNU = {"GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"), "AGPL-3.0": ("Affero General Public License", "3"),
        "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3")}
_CREATIVE_COMMONS = {"CC-BY-4.0": ("Attribution", "by"), "CC-BY-SA-4.0": ("Attribution-ShareAlike", "by-sa"), "CC-BY-NC-4.0": ("Attribution-NonCommercial", "by-nc")}

# File headers and further short wordings.
WORDINGS = [
    *[(license, _GNU_HEADER.format(it="This program", name=name, version=version)) for license, (name, version) in _GNU.items()],
    *[(license, f"under version {version} of the GNU {name}") for license, (name, version) in _GNU.items()],
    # With a bare "version 2" at the end, the Apache License's version nearby would pass for it.
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("AGPL-3.0", "under the GNU Affero General Public License, version 3"),
    *[(license, f"under the GNU {name} v{version}") for license, (name, version) in _GNU.items()],
    *[(license, f"licensed under a Creative Commons {name} 4.0 International License") for license, (name, _) in _CREATIVE_COMMONS.items()],
    *[(license, f"creativecommons.org/licenses/{short}/4.0") for license, (_, short) in _CREATIVE_COMMONS.items()],
    *[(license, f"SPDX-License-Identifier: {license}") for license in
      ("Apache-2.0", "MIT", "ISC", "Unlicense", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", *_GNU, *_CREATIVE_COMMONS)],
    ("AGPL-3.0", """if you modify the Program, your modified version must prominently offer all users interacting with it remotely
     through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
     the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("ISC", "under the ISC License"),
    ("MPL-2.0", "under the Mozilla Public License, version 2.0"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
]


def full_texts() -> dict[str, str]:
    """The standard texts of licenses, by SPDX identifier."""
    return {path.stem: path.read_text() for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}


def templates(spark: SparkSession, notices: dict[str, str] | None = None) -> DataFrame:
    """A table of templates; by default all notices, further wordings and full texts."""
    rows = [*NOTICES.items(), *WORDINGS, *full_texts().items()] if notices is None else list(notices.items())
    return spark.createDataFrame(rows, "license string, notice string")


def shingles(text: Column) -> Column:
    """A hash of the three words from each word on; fewer words make one shingle."""
    plain = F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+", " "))

    def joined(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)))
        return F.slice(runs, 1, F.greatest(F.size(hashes) - (SHINGLE - 1), F.lit(1)))

    some = let(F.transform(F.split(plain, " "), lambda word: F.xxhash64(word)), joined)
    return F.when(plain == "", F.array().cast("array<bigint>")).otherwise(some)


def _signed(frame: DataFrame, shingles: str) -> DataFrame:
    """A row for each band with the least hash of the shingles."""
    def least_hash(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(F.lit(band), s)))

    least = [least_hash(band) for band in range(BANDS)]
    bands = F.explode(F.array(*[F.struct(F.lit(b).alias("band"), x.alias("least")) for b, x in enumerate(least)]))
    return frame.select("*", bands.alias("signature")).select(*frame.columns, "signature.*")


def _needed(n: int) -> int:
    return -(-NEEDED * n // 100)


def _compared(known: list) -> list[tuple]:
    """(notice, license, span, n, own, telling, within) of every template.

    ``telling`` has the shingles that tell it from each license text that
    nearly holds it, ``within`` the templates of other licenses that hold it whole.
    """
    sets, rows = [set(r["own"]) for r in known], []
    for i, (row, own) in enumerate(zip(known, sets)):
        near = [j for j, other in enumerate(sets) if known[j]["license"] != row["license"] and len(own & other) >= _needed(len(own))]
        telling = [sorted(own - sets[j]) for j in near if own - sets[j]]
        # A class holds templates of up to 2, 4, 8, ... shingles.
        span = max(2, 1 << (len(own) - 1).bit_length())
        rows.append((i, row["license"], span, len(own), sorted(own), telling, [j for j in near if own < sets[j]]))
    return rows


def scan(docs: DataFrame, notices: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, license, found, first_word) for every license of every document.

    ``found`` is the largest share of a template's shingles in one window,
    ``first_word`` the first of these windows' matching words.
    """
    known = notices.select("license", F.array_distinct(shingles(F.col("notice"))).alias("own")).where(F.size("own") > 0).collect()
    parts: list[list] = [[]]
    together: set[int] = set()
    for row in _compared(known):
        if parts[-1] and len(together.union(row[4])) > TOGETHER:
            parts.append([])
            together = set()
        parts[-1].append(row)
        together.update(row[4])
    results = [_scan(docs, part, key, text) for part in parts]
    while len(results) > 1:
        results.append(results.pop(0).unionByName(results.pop(0)))
    present = F.collect_set("notice").over(Window.partitionBy("id", "text_hash"))
    best = results[0].withColumn("present", present).where(~F.arrays_overlap("within", "present")).groupBy("id", "text_hash", "license").agg(F.max("best").alias("best"))
    return best.select("id", "license", "best.found", F.greatest(-F.col("best.before"), F.lit(0)).cast("bigint").alias("first_word"))


def _among(array: str, wanted: set[int]) -> Column:
    """The entries of an array whose shingle is wanted; as SQL, since thousands of literals are slow to build one by one."""
    return F.expr(f"filter({array}, x -> x.shingle in ({', '.join(f'{s}L' for s in sorted(wanted))}))")


def _scan(docs: DataFrame, known: list[tuple], key: str, text: str) -> DataFrame:
    """The best window of every template found in a document."""
    table = docs.sparkSession.createDataFrame(
        known, "notice int, license string, span int, n int, templates array<bigint>, telling array<array<bigint>>, within array<int>")
    classes: dict[int, set[int]] = {}
    least: dict[int, int] = {}
    for _, _, span, n, own, _, _ in known:
        classes.setdefault(span, set()).update(own)
        least[span] = min(least.get(span, n), _needed(n))

    placed = F.transform(shingles(F.col(text)), lambda s, i: F.struct(i.alias("place"), s.alias("shingle")))
    met = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), placed.alias("placed"))
    met = met.select("id", "text_hash", _among("placed", set().union(*classes.values())).alias("met"))
    # Texts with too few of a class's shingles cannot hold any of its templates.
    by_class = met.select("id", "text_hash", F.explode(F.array(*[
        F.struct(F.lit(span).alias("span"), F.lit(least[span]).alias("needed"), F.when(F.size("met") >= least[span], _among("met", own)).alias("met"))
        for span, own in sorted(classes.items())])).alias("c")).select("id", "text_hash", "c.*").where(F.size("met") >= F.col("needed"))
    inside = by_class.select("id", "text_hash", "span", "needed", F.explode("met").alias("m")).select(
        "id", "text_hash", "span", "needed", "m.shingle", F.explode(F.array(*[F.floor(F.col("m.place") / F.col("span")) - back for back in (0, 1)])).alias("window"))

    keys = ["id", "text_hash", "span", "window"]
    windows = inside.groupBy(*keys, "needed").agg(F.collect_set("shingle").alias("shingles")).where(F.size("shingles") >= F.col("needed")).drop("needed")
    retrieved = _signed(windows, "shingles").join(F.broadcast(_signed(table, "templates")), ["span", "band", "least"]).dropDuplicates([*keys, "notice"])
    told = F.forall("telling", lambda own: 2 * F.size(F.array_intersect(own, "shingles")) >= F.size(own))
    common = F.size(F.array_intersect("shingles", "templates"))
    matched = retrieved.withColumn("common", common).where((100 * F.col("common") >= NEEDED * F.col("n")) & told)
    return matched.groupBy("id", "text_hash", "license", "notice", "within").agg(
        F.max(F.struct((F.col("common") / F.col("n")).alias("found"), (-F.col("window") * F.col("span")).alias("before"))).alias("best"))
