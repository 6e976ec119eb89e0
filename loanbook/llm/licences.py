"""Licences of files: from their own headers, or from the nearest licence file above them.

Lines, paragraphs and whole texts that speak of rights are compared with
templates by the cosine of sparse TF-IDF vectors. A file without a header of its
own takes the licence of the nearest directory above it that has a licence file,
found by joining on paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import stored

#: Notices, headers and titles by which common licences are declared, and the whole text of short ones.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required "
        "by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE "
        "COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE "
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
        "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
        "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR "
        "BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT "
        "(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
        "POSSIBILITY OF SUCH DAMAGE.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International Public License", "SPDX-License-Identifier: CC-BY-4.0"),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International Public License",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "MIT": (
        "Released under the MIT License",
        "The MIT License (MIT)",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software.",
    ),
    "MPL-2.0": (
        "This source code is subject to the terms of the Mozilla Public License, version 2.0",
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}
#: What a line, paragraph or text that declares a licence speaks of.
RIGHTS = r"(?i)licen[cs]e|copyright|all rights reserved|public domain|permission|redistribut"
#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|unlicense)[^/]*$"
WORD = "[a-z]+|[0-9]+"


def template_terms(templates: dict[str, tuple[str, ...]]) -> tuple[list[tuple[str, int, str, float]], dict[str, float], float]:
    """Unit TF-IDF weights (licence, template, term, weight), idf by term, and that of terms in no template."""
    words = {(name, n): Counter(re.findall(WORD, text.lower())) for name, texts in templates.items() for n, text in enumerate(texts)}
    within = Counter(term for name in templates for term in {t for (n, _), own in words.items() if n == name for t in own})
    idf = {term: math.log((1 + len(templates)) / (1 + n)) + 1 for term, n in within.items()}
    rows = []
    for (name, number), own in words.items():
        length = math.sqrt(sum((n * idf[term]) ** 2 for term, n in own.items()))
        rows += [(name, number, term, n * idf[term] / length) for term, n in own.items()]
    return rows, idf, math.log(1 + len(templates)) + 1


def _passages(text: Column) -> Column:
    """Where a licence may be declared: lines and sentences, paragraphs, and the whole text, without comment signs."""
    plain = F.regexp_replace(text, r"(?m)^[\x20\t]*(?:/?\*+/?|//+|#+|--+|;+|<!--)", "")
    lines, paragraphs = F.split(plain, "\r\n|\r|\n|(?<=[.!?]) "), F.split(plain, r"(?:\r\n|\r|\n)[\x20\t]*(?:\r\n|\r|\n)")
    return F.filter(F.array_distinct(F.concat(lines, paragraphs, F.array(plain))), lambda passage: passage.rlike(RIGHTS))


def scan_licences(files: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, threshold: float = 0.75) -> DataFrame:
    """Give every file its licence.

    ``files``: doc_id, path (``/`` between directories), text; other columns are
    ignored, and repeated rows give repeated results. Every line, every paragraph
    and the whole text are compared with the templates; the best match of at
    least ``threshold`` wins, ties to the first licence by name. Rows with one
    doc_id and path are one file. Null texts have no header, null paths inherit
    nothing.

    Returns doc_id, path, licence (null: none found), similarity (of the header,
    else of the licence file's) and inherited_from (its directory, null for an
    own header).
    """
    weights, idf, unseen = template_terms(templates or TEMPLATES)
    terms = files.sparkSession.createDataFrame(weights, "licence string, template int, term string, weight double")
    idfs = F.create_map(*(F.lit(x) for pair in idf.items() for x in pair))
    file = ["doc_id", "path"]
    passage = [*file, "text_hash", "place"]
    passages = F.posexplode(_passages(F.col("text"))).alias("place", "passage")
    headers = files.where(F.col("text").rlike(RIGHTS)).select(*file, F.xxhash64("text").alias("text_hash"), passages)
    words = headers.select(*passage, F.explode(F.regexp_extract_all(F.lower("passage"), F.lit(WORD), F.lit(0))).alias("term"))
    counted = words.groupBy(*passage, "term").count()
    counted = counted.withColumn("own", F.col("count") * F.coalesce(idfs[F.col("term")], F.lit(unseen)))
    counted = counted.withColumn("length", F.sqrt(F.sum(F.col("own") ** 2).over(Window.partitionBy(*passage))))
    # The templates' terms are a fixed list.
    dots = counted.join(F.broadcast(terms), "term").groupBy(*passage, "licence", "template")
    near = dots.agg(F.round(F.sum(F.col("own") * F.col("weight") / F.col("length")), 9).alias("similarity"))
    near = near.where(F.col("similarity") >= threshold).groupBy(*file, "licence").agg(F.max("similarity").alias("similarity"))
    best = Window.partitionBy(*file).orderBy(F.desc("similarity"), "licence")
    own = stored(near.withColumn("rank", F.row_number().over(best)).where("rank = 1").select(*file, "licence", "similarity"))

    directory = F.regexp_replace("path", "/?[^/]*$", "")
    speaking = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("above")).agg(
        F.max_by(F.struct("licence", "similarity"), F.struct("similarity", "licence")).alias("given")
    )
    directories = files.where("path is not null").select(directory.alias("directory")).distinct()
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    nearest = (
        directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(speaking, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest"))
    )
    own = own.toDF("own_id", "own_path", "licence", "similarity")
    found = files.select(*file, directory.alias("directory"))
    found = found.join(own, F.col("doc_id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
    found = found.join(nearest, "directory", "left")
    return found.select(
        "doc_id",
        "path",
        F.coalesce("licence", "nearest.given.licence").alias("licence"),
        F.coalesce("similarity", "nearest.given.similarity").alias("similarity"),
        F.when(F.col("licence").isNull(), F.col("nearest.above")).alias("inherited_from"),
    )
