"""Licence detection on small texts made up for the test."""

import textwrap

from sluice.llm import licenses
from sluice.llm.licenses import find_licenses, known_licenses, TEXTS
from tests.oracle import data_dir


def test_matches_whole_texts_and_lines_only(spark):
    mit = (TEXTS / "MIT.txt").read_text()
    docs = [(1, "MIT License\n\nCopyright (c) 2020 Some One\n\n" + mit), (2, mit.upper().replace("\n", " ").replace("-", " ")),
            (3, mit + " and more"), (4, "Text.\nReleased under the  MIT licence\nReleased under the MIT License.\nMore."),
            (5, "We said: released under the MIT License."), (6, None), (7, ""), (8, "Copyright 2020 X\nAll rights reserved."),
            (9, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, version 2.0!")]
    df = spark.createDataFrame([(*x, "y") for x in docs], "doc_id long, text string, license string")
    got = {tuple(r) for r in find_licenses(df, known_licenses(spark)).collect()}
    assert got == {(1, "MIT", True), (2, "MIT", True), (4, "MIT", False), (9, "CC-BY-NC-4.0", False), (9, "Apache-2.0", False)}
    assert find_licenses(df.limit(0), known_licenses(spark)).count() == 0


def test_every_licence_as_a_whole_document(spark):
    texts = {path.stem: path.read_text() for path in TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC0-1.0",
            "CC-BY-SA-4.0", "MIT", "ISC"} <= set(texts)
    docs = [(name + how, text) for name, whole in texts.items() for how, text in (
        ("", whole), (" again", "\n\n".join(x if "(c)" in x.lower() else textwrap.fill(x, 50, break_on_hyphens=False, break_long_words=False)
                                           for x in whole.replace("http:", "https:").split("\n\n"))))]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(docs)], "doc_id long, text string")
    got = {(r.doc, r.license) for r in find_licenses(df, known_licenses(spark)).where("entire").collect()}
    assert sorted((docs[i][0], name) for i, name in got) == sorted((name, name.split()[0]) for name, _ in docs)


def test_titles_and_headers(spark):
    mit, apache = (TEXTS / "MIT.txt").read_text(), (TEXTS / "Apache-2.0.txt").read_text()
    docs = [(1, "The MIT License (MIT)\n\nCopyright (c) 2020 Some One\n\n" + mit),
            (2, '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file\nx = 1'),
            (3, "/*\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General "
                "Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n"
                " * (at your option) any later version.\n *\n * More.\n */"),
            (4, apache[:apache.index("   APPENDIX")])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {tuple(r) for r in find_licenses(df, known_licenses(spark)).collect()}
    assert {(1, "MIT", True), (2, "Apache-2.0", False), (3, "GPL-3.0", False), (4, "Apache-2.0", True)} == got


def test_skipped_texts_match_nothing(spark, monkeypatch):
    """With every text in canonical form the result is the same, whatever the spelling."""
    texts = [r.text for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("text").collect()]
    for path in TEXTS.glob("*.txt"):
        whole = path.read_text()
        texts += [whole, whole.replace("license", "licence").replace("sublicen", "sub-licen").replace("organization", "organisation"), whole.upper()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {tuple(r) for r in find_licenses(df, known_licenses(spark)).collect()}
    monkeypatch.setattr(licenses, "telling_words", lambda texts: [""])
    assert got == {tuple(r) for r in find_licenses(df, known_licenses(spark)).collect()} and len({name for _, name, _ in got}) > 12
