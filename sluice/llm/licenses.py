"""Licence detection by canonical digests of entire texts.

A text and a known licence match when they are equal after case, punctuation, white space,
copyright lines and spellings that mean the same are evened out.  Digests of the canonical
forms are joined, so any number of licences costs one comparison per text.  Everything is
a DataFrame expression.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from os.path import commonprefix
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import quoted

TEXTS = Path(__file__).with_name("license_texts")
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Released under the Apache License, Version 2.0",
                   'Licensed under the Apache License, Version 2.0 (the "License")',
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["Licensed under the MIT License", "Released under the MIT License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "Licensed under the GNU General Public License, version 3"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0"],
}
"""Lines and paragraphs that stand for a licence."""
GNU_NOTICE = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
GNU_LICENSES = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.0": ("Library General", "2"),
                "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3")}
TITLES = {"MIT": ["MIT License (MIT)"], "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
          "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD License"]}
"""Usual titles of licences whose text has none, besides their names."""
END = "END OF TERMS AND CONDITIONS"
"""What follows this line tells how to apply a licence and is often left out."""
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "organisation": "organization",
    "whilst": "while", "favour": "favor", "per cent": "percent", "copyright owner": "copyright holder",
    "https": "http",
}
"""Spellings that mean the same, after punctuation has become spaces."""
NOT_A_NOTICE = (r"(?![ \t]*(?:[.,;:\"”]|$)|-|s\b|ed\b|able\b|[ \t]+(?:(?:holder|owner|notice|law|licen[cs]e|disclaimer|statement|doctrine)s?"
                r"|the software|ownership|interest|treaty|permission|resulting|including|and|or|on|of|if|are)\b)")
"""What follows the word copyright where a sentence of a licence is wrapped before it."""


def canonical(text: Column) -> Column:
    """``text`` in lower case, without copyright lines, punctuation and differences in spelling."""
    text = F.regexp_replace(F.lower(text), rf"(?m)^[ \t]*(copyright{NOT_A_NOTICE}|\(c\)(?=.*\b(?:19|20)\d\d\b)|©)[^\n]*$"
                            r"|^[ \t]*all rights reserved\.?[ \t]*$", " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(other), F.lit(usual))
    return text


def known_licenses(spark) -> DataFrame:
    """``license, text`` of the notices and of the licence files that come with this package."""
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows += [(name, GNU_NOTICE.format(what, kind, version)) for name, (kind, version) in GNU_LICENSES.items()
             for what in ("program", "library", "file")]
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text()
        titles = [f"{path.stem} License", *TITLES.get(path.stem, [])]
        rows += [(path.stem, title + text) for title in ("", *(f"{the}{x}\n" for x in titles for the in ("", "The ")))]
        if END in text:
            rows += [(path.stem, text[:text.index(END)] + end) for end in ("", END)]
    return spark.createDataFrame(rows, "license string, text string")


def _lasting(word: str) -> str:
    """The part of a canonical word that every text with it has, however it is spelt there."""
    for other, usual in SPELLINGS.items():
        if word in usual.split() and word not in other.split() or usual in word:
            part = commonprefix([word[word.find(usual):], other]) if usual in word else ""
            word = part if len(part) >= 4 else ""
    return word


def telling_words(texts: list[str]) -> list[str]:
    """A few words (or beginnings of words) of which every canonical text has at least one."""
    left, chosen = [{part for w in text.split() if (part := _lasting(w))} for text in texts], []
    while left := [words for words in left if not words & set(chosen)]:
        counts = Counter(word for words in left for word in words)
        if not counts:
            return [""]
        chosen.append(max(counts, key=lambda w: (counts[w], len(w), w)))
    return chosen


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, license, entire`` for every document that is, or has a line or paragraph that is, a known licence text.

    ``entire`` tells whether the document as a whole is that text.  Null and empty texts and
    lines match nothing; paragraphs end at lines without letters and digits; a licence is listed once per document,
    whatever its number of lines.  Rows that repeat an id count as one document.
    ``known`` has ``license, text`` and is a reference table that fits in memory.

    Only texts, lines and paragraphs with one of the telling words are put in canonical form; no
    other can match.
    """
    wanted = known.select("license", canonical(F.col("text")).alias("text")).where("text != ''").distinct()
    telling = telling_words([r.text for r in wanted.select("text").distinct().collect()])
    may_match = lambda text: reduce(Column.__or__, [F.contains(text, F.lit(w)) for w in telling]) if telling else F.lit(False)

    units = docs.select(F.col(quoted(id_col)).alias("doc"), F.lower(F.col(quoted(text_col))).alias("text")).where(may_match(F.col("text")))
    paragraphs = F.filter(F.split("text", r"\n(?:[^\p{L}\p{N}\n]*\n)+"), lambda part: part.contains("\n"))
    parts = F.filter(F.concat(F.split("text", "\n"), paragraphs), may_match)
    units = units.select("doc", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("entire"), F.col("text").alias("text"))),
        F.transform(F.array_distinct(parts), lambda part: F.struct(F.lit(False).alias("entire"), part.alias("text"))))).alias("unit"))
    digests = wanted.select("license", F.sha2("text", 256).alias("digest"))
    return (units.select("doc", "unit.entire", F.sha2(canonical(F.col("unit.text")), 256).alias("digest"))
            .join(F.broadcast(digests), "digest").groupBy("doc", "license").agg(F.max("entire").alias("entire")))
