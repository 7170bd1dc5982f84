"""Licence texts in documents, found by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, the copyright
line and spelling.  Canonical forms have none of these, so an entire text is a
known licence exactly when its digest is in the table of known digests.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.llm import corpus

#: So many characters of its canonical form tell where a known text may begin.
OPENING = 24
#: Spellings that mean the same in a licence, as pattern and canonical form.
EQUIVALENT = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "organisation": "organization",
    "favour": "favor",
    "https?": "http",
    "gnu gpl": "gnu general public license",
    r"\bv(?:ersion)?\s{0,3}(?=[0-9])": "version ",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

"""
BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.

"""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General
Public License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any
later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

#: Full texts, in files named by their SPDX identifier.
FULL_TEXTS = [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]

#: How a work names its licence in a sentence, and the licence's SPDX identifier.
NAMES = {
    "the MIT License": "MIT",
    "the ISC License": "ISC",
    "the Apache License, Version 2.0": "Apache-2.0",
    "the BSD 2-Clause License": "BSD-2-Clause",
    "the BSD 3-Clause License": "BSD-3-Clause",
    "the Mozilla Public License, version 2.0": "MPL-2.0",
    "the GNU General Public License, version 2": "GPL-2.0-only",
    "the GNU General Public License, version 3": "GPL-3.0-only",
    "the GNU Lesser General Public License, version 2.1": "LGPL-2.1-only",
    "the GNU Lesser General Public License, version 3": "LGPL-3.0-only",
    "the GNU Affero General Public License, version 3": "AGPL-3.0-only",
    "CC0 1.0": "CC0-1.0",
    "CC BY 4.0": "CC-BY-4.0",
    "CC BY-SA 4.0": "CC-BY-SA-4.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
}
SENTENCES = ("Released under {}.", "Licensed under {}.", "Distributed under {}.", "This work is licensed under {}.", "This project is licensed under {}.")
IDENTIFIER = "SPDX-License-Identifier: {}"

#: SPDX identifier (or a name for what has none) and a text that grants the licence.
GRANTS = [
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("Apache-2.0", APACHE_HEADER),
    ("all-rights-reserved", "All rights reserved."),
    ("BSD-2-Clause", BSD_2 + BSD_END),
    ("BSD-3-Clause", BSD_2 + BSD_3 + BSD_END),
    ("GPL-2.0-or-later", GNU_HEADER.format("", "2")),
    ("GPL-3.0-or-later", GNU_HEADER.format("", "3")),
    ("LGPL-3.0-or-later", GNU_HEADER.format("Lesser ", "3")),
    ("AGPL-3.0-or-later", GNU_HEADER.format("Affero ", "3")),
    ("MPL-2.0", MPL_HEADER),
    *FULL_TEXTS,
]
#: All texts that are looked for: grants, sentences that name a licence, and identifier lines.
KNOWN = [
    *GRANTS,
    *((license_id, sentence.format(name)) for name, license_id in NAMES.items() for sentence in SENTENCES),
    *((license_id, IDENTIFIER.format(license_id)) for license_id in sorted({*NAMES.values(), *(i for i, _ in GRANTS)} - {"all-rights-reserved"})),
]

#: A line that says whose the copyright is: it has a year, or a name in place of what licences say about copyright.
COPYRIGHT_LINE = (
    r"(?m)^[ \t\r*#/;-]*+(?:(?:(?i:copyright)\b|\([cC]\)|©)[^\n]*(?:[0-9]{4}|(?i:<year>|\[year\]))[^\n]*"
    r"|(?:(?i:copyright)\b(?: *(?:\([cC]\)|©))?|©) +(?i:by +)?(?!(?i:holder|owner|notice|law|licen|statement|permission|interest|on\b))\p{Lu}[^\n]{0,200})$"
)
#: What BSD texts fill in or number as they like, as pattern and canonical form; only texts with ``BSD_SIGN`` are searched.
BSD_SIGN = "redistribution"
BSD_BLANKS = {
    r"(?m)^ ?(?:[0-9]{1,2}|[a-d]) (?=redistributions? |neither )": "",
    r"(?s)\bneither\s+the\s+names?\s+of\s.{1,300}?\snor\s+the\s+names\s+of\s+(?:its|their|any)\s": "neither the name of the copyright holder nor the names of its ",
    r"(?s)\bsoftware\s+is\s+provided\s+by\s.{1,300}?\sas\s+is\s": "software is provided by the copyright holders and contributors as is ",
    r"(?s)\bin\s+no\s+event\s+shall\s.{1,300}?\sbe\s+liable\s+for\s+any\s+direct\s": "in no event shall the copyright holder or contributors be liable for any direct ",
}


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines, with a space for all punctuation but line breaks, and with one spelling."""
    out = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, same in EQUIVALENT.items():
        out = F.regexp_replace(out, pattern, same)
    filled = F.transform(F.array(out), _without_bsd_blanks)
    return F.get(filled, F.lit(0))


def _without_bsd_blanks(text: Column) -> Column:
    out = text
    for pattern, same in BSD_BLANKS.items():
        out = F.regexp_replace(out, pattern, same)
    return F.when(text.contains(BSD_SIGN), out).otherwise(text)


def _joined(canonical_text: Column) -> Column:
    return F.btrim(F.regexp_replace(canonical_text, r"\s+", " "))


def _digest(canonical_text: Column) -> Column:
    return F.sha2(_joined(canonical_text), 256)


def _paragraphs(canonical_text: Column) -> Column:
    return F.filter(F.transform(F.split(canonical_text, r"\n\s*\n"), lambda part: F.btrim(part, F.lit(" \n"))), lambda part: part != "")


def known_digests(licenses: DataFrame) -> DataFrame:
    """``license_id`` and ``digest`` of each different text in ``licenses`` (``license_id``, ``text``)."""
    return licenses.where("text is not null").select("license_id", _digest(canonical(F.col("text"))).alias("digest")).distinct()


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """One row for each document and licence that it holds: ``doc_id``, ``license_id``, ``whole``, ``n_places``.

    An entire text is the document itself (``whole``), a line, a paragraph between
    empty lines, or a run of as many paragraphs as a known text has.  ``n_places``
    counts the places where such lines and paragraphs end, so a licence with its
    title counts once.  Documents that agree on ``doc_id`` count together.  A null
    or empty text has no licence.
    """
    known = licenses.where("text is not null").select(canonical(F.col("text")).alias("form"))
    shapes = known.select(F.substring(_joined(F.col("form")), 1, OPENING).alias("opening"), F.size(_paragraphs(F.col("form"))).alias("n")).where("n > 1").distinct().collect()
    openings, counts = sorted({row.opening for row in shapes}), sorted({row.n for row in shapes})
    forms = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), canonical(F.col("text")).alias("form"))
    # A place is a paragraph's number and how many of its lines follow.
    part = lambda kind, at, text, after=F.lit(0): F.struct(F.lit(kind).alias("kind"), at.cast("int").alias("at"), after.cast("int").alias("after"), text.alias("part"))
    several = F.filter(F.transform("all", lambda text, at: part("part", at, text)), lambda p: p["part"].contains("\n"))
    split = lambda text, at: F.transform(F.array(F.split(text, "\n")), lambda own: F.transform(own, lambda line, n: part("part", at, line, F.size(own) - 1 - n)))
    lines = F.flatten(F.flatten(F.transform("all", split)))
    parted = forms.select("*", _paragraphs(F.col("form")).alias("all"))
    single = parted.select("doc_id", "row", F.explode(F.concat(F.array(part("whole", F.lit(0), F.col("form"))), several, lines)).alias("p"))
    texts = single.where(F.btrim("p.part", F.lit(" \n")) != "")
    if counts:
        # Only a paragraph that opens like a known text can begin a run.
        begins = parted.select("doc_id", "row", "all", F.posexplode("all").alias("first", "text"))
        begins = begins.where(F.substring(_joined(F.col("text")), 1, OPENING).isin(openings) | (F.char_length(_joined(F.col("text"))) < OPENING))
        sized = begins.select("*", F.explode(F.array(*map(F.lit, counts))).alias("n")).where(F.col("first") + F.col("n") <= F.size("all"))
        run = F.array_join(F.slice("all", F.col("first") + 1, F.col("n")), "\n")
        opens = F.substring(_joined(run), 1, OPENING).isin(openings)
        texts = texts.unionByName(sized.where(opens).select("doc_id", "row", part("part", F.col("first") + F.col("n") - 1, run).alias("p")))
    found = texts.select("doc_id", "row", "p.kind", "p.at", "p.after", _digest(F.col("p.part")).alias("digest")).join(known_digests(licenses), "digest")
    places = found.groupBy("doc_id", "license_id", "row", "kind", "at", "after").agg(F.lit(1).alias("n"))
    return places.groupBy("doc_id", "license_id").agg(F.bool_or(F.col("kind") == "whole").alias("whole"), F.count_if(F.col("kind") != "whole").alias("n_places"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state, by the texts in ``KNOWN``."""
    return find_licenses(corpus.documents(spark, tables_dir), spark.createDataFrame(KNOWN, "license_id string, text string"))
