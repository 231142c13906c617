"""Licences of files, in DataFrame expressions only.

Notices in a file's text are compared with licence templates by the cosine of
their TF-IDF vectors. A file without a notice of its own takes the licence of
the licence file in its nearest ancestor directory.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftgrid.operators.materialize import materialize

#: Names of licences by SPDX identifier, as titles and notices have them.
NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons Zero v1.0 Universal License"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "LGPL v2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPL v3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL 2.0"],
}
WORDINGS = [
    "{}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under the terms of {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "This software is released under {}",
]
#: Lines that name a licence by its identifier.
TAGS = ["SPDX-License-Identifier: {}", "License: {}", "{} licensed", "Licensed under {}"]
#: What may follow the identifier of a GNU licence.
VERSIONS = ["", "-only", "-or-later"]
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, "
    "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, "
    "special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or "
    "services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, "
    "whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use "
    "of this software, even if advised of the possibility of such damage."
)
#: Passages of the licences themselves, their headings with dates, and the notices they ask for.
TEXTS = {
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007", GNU_NOTICE.format("GNU Affero General Public License", 3)],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [BSD_TERMS + BSD_DISCLAIMER],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license", BSD_NAMES, BSD_TERMS + BSD_NAMES + BSD_DISCLAIMER],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991", GNU_NOTICE.format("GNU General Public License", 2)],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007", GNU_NOTICE.format("GNU General Public License", 3)],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999", GNU_NOTICE.format("GNU Lesser General Public License", 2.1)],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007", GNU_NOTICE.format("GNU Lesser General Public License", 3)],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
}
#: What texts are compared with. Several wordings of one licence are separate templates.
TEMPLATES = {
    license: [wording.format(name) for name in names for wording in WORDINGS]
    + [tag.format(license + version) for tag in TAGS for version in (VERSIONS if "GPL" in license else [""])]
    + TEXTS.get(license, [])
    for license, names in NAMES.items()
}
#: A passage that says this states no licence, whatever it is like.
DENIAL = r"(?i)\b(?:not|never|no longer)\s+(?:\w+\s+){0,2}(?:licen[sc]ed|released|distributed|available|covered)\s+(?:\w+\s+){0,4}?(?:under|by)\b"
#: Between blocks stand lines without a letter or digit, as in comments.
BLANK_LINES = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
SENTENCE_END = r"(?<=[.:;])\s+"
NOT_TERM = "[^a-z0-9]+"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)(\.[a-z]+)?$"


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), NOT_TERM, -1), lambda t: t != "")


def template_terms(templates: Mapping[str, list[str]]) -> list[tuple[str, int, Counter]]:
    return [
        (name, k, Counter(t for t in re.split(NOT_TERM, text.lower()) if t))
        for name, texts in templates.items()
        for k, text in enumerate(texts)
    ]


def cue_terms(vectors: list[dict[str, float]], threshold: float) -> set[str]:
    """Terms of which a text must have one to be within ``threshold`` of any vector.

    Each vector gives up its heaviest terms until the rest is too short for a
    cosine of ``threshold``, whatever else a text contains.
    """
    cues = set()
    for vector in vectors:
        left = sum(w * w for w in vector.values())
        bound = threshold * threshold * left
        for term, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            if left < bound:
                break
            cues.add(term)
            left -= weight * weight
    return cues


def passages(text: Column, is_license: Column) -> Column:
    """Lines, blocks of lines and their sentences, and a licence file's text as a whole."""
    blocks = F.split(text, BLANK_LINES, -1)
    sentences = F.flatten(F.transform(blocks, lambda block: F.split(block, SENTENCE_END, -1)))
    whole = F.when(is_license, F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.split(text, "\n", -1), blocks, sentences, whole))


def own_licenses(
    files: DataFrame, id_col: str, path_col: str, text_col: str, templates: Mapping[str, list[str]], threshold: float
) -> DataFrame:
    """``(id, license, score)`` of files with a passage within ``threshold`` of a template."""
    spark = files.sparkSession
    parsed = template_terms(templates)
    vocabulary = sorted({t for _, _, counts in parsed for t in counts})
    known = F.array(*map(F.lit, vocabulary))
    is_license = F.coalesce(F.col(path_col).rlike(LICENSE_FILE), F.lit(False)).alias("is_license")
    texts = files.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), is_license)

    # At most one row per term of the templates comes back from all documents.
    per_doc = texts.select(F.explode(F.array_intersect(terms(F.col("text")), known)).alias("term"))
    frequency = {r["term"]: r["count"] for r in per_doc.groupBy("term").count().collect()}
    n_docs = texts.count()
    idf = {t: math.log((n_docs + 2) / (frequency.get(t, 0) + 1)) for t in vocabulary}
    typical = sum(idf.values()) / len(idf)

    vectors = [{t: n * idf[t] for t, n in counts.items()} for _, _, counts in parsed]
    norms = [math.sqrt(sum(w * w for w in v.values())) for v in vectors]
    weights = spark.createDataFrame(
        [(t, idf[t], name, k, w / norm) for (name, k, _), v, norm in zip(parsed, vectors, norms) for t, w in v.items()],
        "term string, idf double, license string, wording int, weight double",
    )
    cues = rf"(?i)\b({'|'.join(sorted(cue_terms(vectors, threshold)))})\b"

    lines = texts.where(F.col("text").rlike(cues)).select(
        "id",
        F.posexplode(F.filter(passages(F.col("text"), F.col("is_license")), lambda x: x.rlike(cues) & ~x.rlike(DENIAL))).alias("line", "content"),
    )
    counted = (
        lines.select("id", "line", F.explode(terms(F.col("content"))).alias("term")).groupBy("id", "line", "term").count()
    )
    # Words outside the templates lengthen a line's vector as a typical term does.
    idfs = spark.createDataFrame(list(idf.items()), "term string, idf double")
    weighted = counted.join(F.broadcast(idfs), "term", "left").withColumn("tf", F.col("count") * F.coalesce("idf", F.lit(typical)))
    norm = weighted.groupBy("id", "line").agg(F.sqrt(F.sum(F.col("tf") * F.col("tf"))).alias("norm"))
    dots = (
        weighted.select("id", "line", "term", "tf").join(F.broadcast(weights.drop("idf")), "term")
        .groupBy("id", "line", "license", "wording")
        .agg(F.sum(F.col("tf") * F.col("weight")).alias("dot"), F.count("*").alias("shared"))
        # One word in common, such as a name, states no licence.
        .where("shared > 1")
    )
    scored = dots.join(norm, ["id", "line"]).select("id", "license", (F.col("dot") / F.col("norm")).alias("score"))
    best = F.max(F.struct(F.round("score", 9).alias("score"), "license")).alias("best")
    return scored.where(F.col("score") >= threshold).groupBy("id").agg(best).select("id", "best.license", "best.score")


def nearest_license_dirs(dirs: DataFrame, licensed: DataFrame) -> DataFrame:
    """For each different ``dir`` the ``license`` and ``license_dir`` of its nearest ancestor in ``licensed``."""
    parts = F.split("dir", "/", -1)
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    ancestors = dirs.distinct().select("dir", F.posexplode(F.array_distinct(above)).alias("depth", "license_dir"))
    nearest = F.max(F.struct("depth", "license_dir", "license")).alias("nearest")
    return ancestors.join(licensed, "license_dir").groupBy("dir").agg(nearest).select("dir", "nearest.license_dir", "nearest.license")


def scan_licenses(
    files: DataFrame,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
    templates: Mapping[str, list[str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """The licence of every file: its own, or the one that holds for its directory.

    Whole texts are scanned, by line, sentence and block of lines, and licence
    files also as a whole. Returns one row per row of ``files``:
    its id, path, ``license``, ``score`` (cosine; NULL if inherited), ``basis``
    (``own``, ``inherited`` or NULL) and ``license_dir``. Of several notices the
    closest to a template counts, then the last name in the alphabet; that also
    settles two licence files in one directory. A file without a path inherits
    nothing; a file without text can inherit.
    """
    own = materialize(own_licenses(files, id_col, path_col, text_col, templates, threshold))
    paths = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path")).withColumn(
        "dir", F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).when(F.col("path").isNotNull(), "")
    )
    found = materialize(paths.join(own, "id", "left"))
    licensed = (
        found.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE))
        .groupBy(F.col("dir").alias("license_dir")).agg(F.max(F.struct("score", "license")).alias("best"))
        .select("license_dir", "best.license")
    )
    open_dirs = found.where("license is null and dir is not null").select("dir")
    inherited = materialize(nearest_license_dirs(open_dirs, licensed)).withColumnRenamed("license", "from_dir")
    takes = F.col("license").isNull() & F.col("from_dir").isNotNull()
    return found.join(inherited, "dir", "left").select(
        F.col("id").alias(id_col),
        F.col("path").alias(path_col),
        F.coalesce("license", "from_dir").alias("license"),
        "score",
        F.when(F.col("license").isNotNull(), "own").when(takes, "inherited").alias("basis"),
        F.when(takes, F.col("license_dir")).alias("license_dir"),
    )
