"""Licence texts in changed dress, and texts that are no licence.  All documents are made up."""

import re
import textwrap

from threadsift.llm import licenses


def test_canonical_texts_match_whole_texts_only(spark):
    mit = licenses.MIT.replace("\n", " ").replace('"', "'").upper().replace("SUBLICENSE", "SUB-LICENCE")
    rows = [
        (1, f"The MIT License (MIT)\n\nCopyright (c) 2019 Some Person\n\n{mit}"),
        (2, f"def f(): pass\n\n{licenses.ISC}\n\nmore text"),
        (3, "Some prose.\nreleased under the MIT licence\nLicensed under CC BY NC 4.0"),
        (4, "He said it was released under the MIT License."),
        (5, None),
        (6, ""),
        (7, "All rights reserved\nAll Rights Reserved!"),
        (8, "Licensed under the Apache License, Version 2.0"),
        (None, "All rights reserved."),
        (9, "\n \n...\n"),
        (10, "Licensed under the Apache License, v2.0"),
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, form string")
    known = spark.createDataFrame(licenses.KNOWN, "license_id string, text string")
    found = sorted(map(tuple, licenses.find_licenses(docs, known).collect()), key=str)
    assert found == sorted(
        [
            (1, "MIT", True, 1),
            (2, "ISC", False, 1),
            (3, "MIT", False, 1),
            (3, "CC-BY-NC-4.0", False, 1),
            (7, "all-rights-reserved", False, 2),
            (8, "Apache-2.0", True, 1),
            (10, "Apache-2.0", True, 1),
            (None, "all-rights-reserved", True, 1),
        ],
        key=str,
    )
    assert licenses.find_licenses(docs.limit(0), known).count() == 0
    assert licenses.find_licenses(docs, known.limit(0)).count() == 0


def test_very_many_line_breaks_take_no_time(spark):
    text = "\n" * 400_000 + "Released under the MIT License."
    found = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame(licenses.KNOWN, "license_id string, text string"))
    assert [(r.doc_id, r.license_id, r.whole) for r in found.collect()] == [(1, "MIT", True)]


def test_licences_of_several_paragraphs_inside_longer_documents(spark):
    known = dict(licenses.FULL_TEXTS)
    texts = {
        "MIT": "The MIT License (MIT)\n\nCopyright (c) 2020 Some Person\n\n" + licenses.MIT,
        "ISC": licenses.ISC,
        "Apache-2.0": "/*\n * " + licenses.APACHE_HEADER.replace("\n", "\n * ") + "\n */",
        "BSD-3-Clause": licenses.BSD_2 + licenses.BSD_3 + licenses.BSD_END,
        "MPL-2.0": known["MPL-2.0"],
        "GPL-3.0-only": known["GPL-3.0-only"],
    }
    docs = spark.createDataFrame([(name, f"# Tool\n\nWhat it does.\n\n{text}\n\nThe end.") for name, text in texts.items()], "doc_id string, text string")
    found = licenses.find_licenses(docs, spark.createDataFrame(licenses.KNOWN, "license_id string, text string")).collect()
    assert {(name, name, False) for name in texts} <= {(r.doc_id, r.license_id, r.whole) for r in found}
    assert [r.n_places for r in found if r.doc_id == "MIT"] == [1]


def copies(text):
    """The text as projects really have it: wrapped anew, in comments, in capitals, with holders and markers of their own."""
    if re.search(r"(?m)^ *Copyright", text):
        # Texts with a copyright line of their own are passed on as they were published.
        yield from (text, textwrap.indent(text, " * "), text.upper())
        return
    paragraphs = [" ".join(part.split()) for part in re.split(r"\n\s*\n", text)]
    wrap = lambda width, prefix="": "\n\n".join(textwrap.fill(part, width, initial_indent=prefix, subsequent_indent=prefix) for part in paragraphs)
    yield wrap(60)
    yield wrap(100, " * ")
    yield wrap(76, "# ").upper()
    yield f"Copyright 2014-2020 A. Person <a@b.example>\n{wrap(79)}"
    yield f"Copyright (c) Some Company, Inc. and its affiliates\n{wrap(79, '// ')}"
    if licenses.BSD_2[:40] in text:
        named = wrap(79).replace("the copyright holder nor", "Some Company, Inc. nor")
        yield re.sub(r"(?m)^[123]\. ", "* ", named)
        yield re.sub(r"(?m)^([123])\. ", r"(\1) ", named).replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "SOME COMPANY AND\nCONTRIBUTORS").replace("HOLDER OR", "OWNER OR")


def test_copies_of_every_grant_are_found(spark):
    made = [(f"{n} {at}", license_id, text) for n, (license_id, grant) in enumerate(licenses.GRANTS) for at, text in enumerate(copies(grant))]
    docs = spark.createDataFrame([(key, f"Read me.\n\n{text}\n\nThat is all.") for key, _, text in made], "doc_id string, text string")
    found = {(r.doc_id, r.license_id) for r in licenses.find_licenses(docs, spark.createDataFrame(licenses.KNOWN, "license_id string, text string")).collect()}
    assert [(key, license_id) for key, license_id, _ in made if (key, license_id) not in found] == []


def test_sentences_and_identifiers(spark):
    lines = {
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0-or-later",
        "Licensed under CC0 1.0.": "CC0-1.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0-only",
        "Copyright holders may choose any licence.": None,
    }
    docs = spark.createDataFrame([(line, f"code\n{line}\nmore code") for line in lines], "doc_id string, text string")
    found = licenses.find_licenses(docs, spark.createDataFrame(licenses.KNOWN, "license_id string, text string")).collect()
    assert {r.doc_id: r.license_id for r in found} == {line: of for line, of in lines.items() if of}
