"""Licences of files: TF-IDF likeness of their notices to templates, and inheritance down the folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import words
from cartlens.session import materialize

# Short notices by which files name their licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under the Creative Commons Attribution 4.0 International License CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
]

# Full texts of the short licences.
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
FULL_TEXTS = [
    ("BSD-2-Clause", f"{_BSD_START} {_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD_START} {_BSD_NAMES} {_BSD_END}"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE
AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included
in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
]

# Standard headers of source files, and the opening passages of the long licences' own files.
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This {work} is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the {name} along with this
{work}. If not, see https://www.gnu.org/licenses/."""
_GNU_OPENING = """{name} Version {version}, {date} Copyright (C) {year} Free Software Foundation, Inc. Everyone is permitted to copy and
distribute verbatim copies of this license document, but changing it is not allowed."""
_GNU_LICENSES = [
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007", "program"),
    ("GPL-1.0", "GNU General Public License", "1", "February 1989", "program"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991", "program"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007", "program"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991", "library"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999", "library"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007", "library"),
]
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the
License."""),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GFDL-1.2", _GNU_OPENING.format(name="GNU Free Documentation License", version="1.2", date="November 2002", year="2000, 2001, 2002")),
    ("GFDL-1.3", _GNU_OPENING.format(name="GNU Free Documentation License", version="1.3", date="3 November 2008", year="2000, 2001, 2002, 2007, 2008")),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *[(license, _GNU_HEADER.format(name=name, version=version, work=work)) for license, name, version, _, work in _GNU_LICENSES],
    *[(license, _GNU_OPENING.format(name=name, version=version, date=date, year=date[-4:])) for license, name, version, date, _ in _GNU_LICENSES],
]
TEMPLATES = NOTICES + FULL_TEXTS + HEADERS

NOTICE = r"(?i)\b(licen[cs]e[ds]?|copyright|spdx|public domain)\b"
# Words of which every paragraph of a licence or header has one.
LEGAL = r"(?i)licen[cs]e|copyright|permi(t|ssion)|redistribut|warrant|free software|all rights reserved"
COMMENT_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/|\*+|//+|#+|;+|--+|<!--|%+)?[ \t]*|[ \t]*(?:\*/|-->)?[ \t]*$"
SPDX = r"SPDX-License-Identifier:[\s(]*([A-Za-z0-9][A-Za-z0-9.-]*?)(?:-only|-or-later)?(?![A-Za-z0-9.-])"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\..*)?$"


def notice_lines(text: Column) -> Column:
    """The lines of a text that speak of licences."""
    return F.filter(F.split(text, r"\R"), lambda line: line.rlike(NOTICE))


def legal_blocks(text: Column) -> Column:
    """Runs of paragraphs in legal language, without comment marks: whole headers and whole short licences."""
    paragraphs = F.split(F.regexp_replace(F.regexp_replace(text, r"\R", "\n"), COMMENT_MARKS, ""), r"\n{2,}")
    marked = F.transform(paragraphs, lambda p: F.when(p.rlike(LEGAL), p).otherwise(F.lit("\f")))
    return F.filter(F.split(F.array_join(marked, "\n"), r"\s*\f\s*"), lambda block: block != "")


def match_notices(notices: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.6) -> DataFrame:
    """The best template for each distinct notice: notice, license, similarity.

    Notice and template are sparse TF-IDF vectors; the inverse document
    frequencies come from all notices and templates.  Of equally similar
    licences the first by name is taken; below ``threshold`` there is none.
    """
    spark = notices.sparkSession
    known = spark.createDataFrame(templates, "license string, notice string")
    texts = materialize(notices.select("notice").distinct().withColumn("license", F.lit(None).cast("string"))
                        .unionByName(known))
    texts = texts.withColumn("key", F.xxhash64("license", "notice"))
    # From here on keys stand for the texts, which may be long.
    terms = (texts.select("key", "license", F.explode(words(F.col("notice"))).alias("term"))
             .groupBy("key", "license", "term").agg(F.count("*").alias("tf")))
    idf = terms.groupBy("term").agg((F.ln((1 + texts.count()) / (1 + F.count("*"))) + 1).alias("idf"))
    weights = terms.join(idf, "term").select("key", "license", "term", (F.col("tf") * F.col("idf")).alias("weight"))
    norms = weights.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    weights = materialize(weights.join(norms, "key").select("key", "license", "term", (F.col("weight") / F.col("norm")).alias("weight")))
    ours = weights.where("license is null").select("key", "term", F.col("weight").alias("w"))
    # The templates are a parameter of some dozen texts.
    theirs = F.broadcast(weights.where("license is not null").select("license", F.col("key").alias("template"), "term", "weight"))
    best = (ours.join(theirs, "term").groupBy("key", "license", "template").agg(F.sum(F.col("w") * F.col("weight")).alias("similarity"))
            .groupBy("key").agg(F.min(F.struct((-F.round("similarity", 9)).alias("distance"), "license")).alias("best"))
            .select("key", "best.license", (-F.col("best.distance")).alias("similarity"))
            .where(F.col("similarity") >= threshold))
    return texts.select("key", "notice").join(best, "key").select("notice", "license", "similarity")


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.6) -> DataFrame:
    """The licence of every file: its own, or that of the licence file in the nearest folder above.

    ``files`` has path (with ``/``) and text.  An SPDX mark decides,
    by the first licence it names; of several marks, the first by name counts.
    Otherwise every line of a text that speaks of licences and every run of
    paragraphs in legal language, such as a header or a whole licence, is
    compared with the templates; the most similar one decides.  A
    file without a licence of its own inherits from a licence file in its
    folder or in the nearest folder above it that has one with a known licence.

    Returns one row per input row: path, license, similarity (1 for SPDX
    marks), inherited_from (the folder, null for an own licence).  Null and
    empty texts have no notice; a null path inherits nothing; rows that repeat
    a path each count; if the licence files of a folder disagree, the most
    similar decides.  Extra columns are ignored; an empty table gives an empty
    result.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    speaks = text.rlike(NOTICE)
    rows = files.select("path", F.when(speaks, F.array_distinct(F.concat(notice_lines(text), legal_blocks(text)))).otherwise(none).alias("notices"),
                        F.when(speaks, F.array_min(F.regexp_extract_all(text, F.lit(SPDX), F.lit(1)))).alias("mark"))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    found = rows.where("mark is null").select("row", F.explode("notices").alias("notice"))
    own = (found.join(match_notices(found, templates, threshold), "notice").select("row", "similarity", "license")
           .unionByName(rows.where("mark is not null").select("row", F.lit(1.0).alias("similarity"), F.col("mark").alias("license")))
           .groupBy("row").agg(F.max(F.struct("similarity", "license")).alias("own")))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    placed = materialize(rows.drop("notices", "mark").join(own, "row", "left").withColumn("folder", folder)
                         .withColumn("name", F.regexp_extract("path", r"[^/]*$", 0)))
    grants = (placed.where(F.col("name").rlike(LICENSE_FILE) & F.col("own").isNotNull())
              .groupBy(F.col("folder").alias("above")).agg(F.max("own").alias("grant")))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inherited = (placed.where("own is null and folder is not null").select("folder").distinct()
                 .withColumn("above", F.explode(F.array_distinct(above))).join(grants, "above")
                 .groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "grant")).alias("from")))
    license = F.coalesce("own", "from.grant")
    return (placed.join(inherited, "folder", "left")
            .select("path", license["license"].alias("license"), license["similarity"].alias("similarity"),
                    F.when(F.col("own").isNull(), F.col("from.above")).alias("inherited_from")))
