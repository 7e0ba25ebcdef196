"""License notices by an exact set-similarity join with known templates.

A text's blocks are windows of words that overlap by half, long enough to hold any
template whole wherever line breaks fall.  A block matches a template if it holds at
least 0.8 of the template's distinct words, close together.  Three filters spare
almost every comparison and lose no match:

- prefix: with words ordered by how many texts hold them, a match must hold one of
  the template's few rarest words;
- length: a block with fewer distinct words than a match needs is skipped;
- position: counting from the rare end, a comparison stops when the words left can't
  reach the threshold.

Versions and variants of a license share nearly all words of their notices.  Where a
template has telling words, a block must hold these too, in their order.

The order comes from the corpus, for the templates' own words only, so what the
driver reads is bounded by the templates.  Besides templates, phrases that name a
license count wherever their words stand consecutively.

Words are letters, digits and non-ASCII characters after A-Z is lower-cased.  Null and
empty texts have no words, no labels and score 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.llm.tables import read

#: Phrases that name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of common notices, by SPDX-like label.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-2.0": "licensed under the GNU General Public License, version 2",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "lgpl-2.0": "licensed under the GNU Library General Public License, version 2",
    "lgpl-2.1": "licensed under the GNU Lesser General Public License, version 2.1",
    "lgpl-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "agpl-3.0": "licensed under the GNU Affero General Public License, version 3",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
                "this software and associated documentation files, to deal in the Software "
                "without restriction",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "bsd-3-clause": "Neither the name of the copyright holder nor the names of its contributors may "
                    "be used to endorse or promote products derived from this software",
    "mpl-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with "
           "or without fee is hereby granted",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    **{f"cc-by-{short}": f"This work is licensed under a Creative Commons Attribution-{name} 4.0 "
                         "International License" for short, name in (
        ("sa", "ShareAlike"), ("nc", "NonCommercial"), ("nd", "NoDerivatives"),
        ("nc-sa", "NonCommercial-ShareAlike"), ("nc-nd", "NonCommercial-NoDerivatives"))},
    "unlicense": "This is free and unencumbered software released into the public domain",
}
CONTAINMENT = 0.8


def _gnu(name: str, version: str) -> str:
    """A GNU license with its version after or before the name."""
    full, number = f"gnu {name}general public license", rf"(?:version |v ?){version}(?! \d\b)"
    return (rf"\b{full}(?: as published by the free software foundation)?(?: either)? {number}\b"
            rf"|\b{number}(?: or(?: any)? later(?: version)?)? of the {full}\b")


#: Words that tell a template from those of other versions and variants.
TELLING = {label: re.compile(words.encode()) for label, words in {
    "apache-2.0": r"\bapache license version 2\b",
    "gpl-2.0": _gnu("", "2(?: 0)?"), "gpl-3.0": _gnu("", "3(?: 0)?"),
    "lgpl-2.0": _gnu("(?:library|lesser) ", "2(?: 0)?"), "lgpl-2.1": _gnu("lesser ", "2 1"),
    "lgpl-3.0": _gnu("lesser ", "3(?: 0)?"), "agpl-3.0": _gnu("affero ", "3(?: 0)?"),
    "mpl-1.1": r"\bmozilla public license (?:v|version) 1 1\b",
    "mpl-2.0": r"\bmozilla public license (?:v|version) 2 0\b",
    "cc-by": r"\battribution \d", "cc-by-sa": r"\battribution share ?alike \d",
    "cc-by-nc": r"\battribution non ?commercial \d", "cc-by-nd": r"\battribution no ?deriv\w+ \d",
    "cc-by-nc-sa": r"\battribution non ?commercial share ?alike \d",
    "cc-by-nc-nd": r"\battribution non ?commercial no ?deriv\w+ \d",
}.items()}

_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128
                  else 32 for c in range(256))
_RESULT = (T.StructType().add("n_words", T.LongType()).add("n_base", T.LongType())
           .add("first_word", T.LongType()).add("last_word", T.LongType())
           .add("base_labels", T.StringType()).add("labels", T.StringType())
           .add("score", T.DoubleType()))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


def _needed(n: int) -> int:
    """Template words that a match holds, of n; 1e-9 keeps whole numbers whole."""
    return math.ceil(n * CONTAINMENT - 1e-9)


class TemplateIndex:
    """Templates as word lists from rare to frequent, found by their prefix words."""

    def __init__(self, templates: dict[str, str], holders: dict[bytes, int]):
        self.templates = [(label, sorted(set(words_of(text)), key=lambda w: (holders.get(w, 0), w)))
                          for label, text in templates.items()]
        self.window = 2 * max((len(words_of(text)) for text in templates.values()), default=1)
        self.by_prefix: dict[bytes, list[int]] = {}
        for i, (_, words) in enumerate(self.templates):
            for word in words[:len(words) - _needed(len(words)) + 1]:
                self.by_prefix.setdefault(word, []).append(i)

    def matches(self, words: list[bytes]) -> Iterator[tuple[str, float]]:
        """Label and containment of each block that meets a template's threshold."""
        rare = self.by_prefix.keys() & set(words)
        if not rare:
            return
        step = max(1, self.window // 2)
        for start in range(0, max(1, len(words) - step), step):
            block = set(words[start:start + self.window])
            for i in {i for word in rare & block for i in self.by_prefix[word]}:
                label, template = self.templates[i]
                needed = _needed(len(template))
                spare = len(template) - needed
                if len(block) < needed:
                    continue
                for word in template:
                    spare -= word not in block
                    if spare < 0:
                        break
                else:
                    telling = TELLING.get(label)
                    if telling and not telling.search(b" ".join(words[start:start + self.window])):
                        continue
                    yield label, (needed + spare) / len(template)


def _phrase_places(words: list[bytes]) -> Iterator[tuple[int, str]]:
    line = b" " + b" ".join(words) + b" "
    for phrase, label in PHRASES.items():
        sought, at, place, counted = f" {phrase} ".encode(), -1, 0, 0
        while (at := line.find(sought, at + 1)) >= 0:
            place, counted = place + line.count(b" ", counted, at), at
            yield place, label


def holders(documents: DataFrame, templates: dict[str, str]) -> dict[bytes, int]:
    """How many texts hold each word of the templates."""
    wanted = sorted({word for text in templates.values() for word in words_of(text)})

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def held(texts: pa.Array) -> pa.Array:
        known = frozenset(wanted)
        return pa.array([[w.decode() for w in known.intersection(words_of(text))]
                         for text in texts.to_pylist()], pa.list_(pa.string()))

    counts = (documents.select(F.explode(held("text")).alias("word")).groupBy("word").count())
    return {row["word"].encode(): row["count"] for row in counts.collect()}


def license_notices(documents: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """Notices of every row of ``documents``.

    n_base counts the places of the phrases, first_word and last_word are their
    smallest and largest start, base_labels and labels are sorted and joined by commas.
    score is 1 with a phrase, else the best containment of a matched template, else 0.
    """
    templates = TEMPLATES if templates is None else templates
    order = holders(documents, templates)

    @F.arrow_udf(_RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        index, rows = TemplateIndex(templates, order), []
        for text in texts.to_pylist():
            words = words_of(text)
            places = list(_phrase_places(words))
            starts, base = [at for at, _ in places], {label for _, label in places}
            found = list(index.matches(words))
            rows.append({
                "n_words": len(words), "n_base": len(places),
                "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                "base_labels": ",".join(sorted(base)),
                "labels": ",".join(sorted(base | {label for label, _ in found})),
                "score": 1.0 if base else max((share for _, share in found), default=0.0)})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
            ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
            ("score", pa.float64())]))

    return documents.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of every whole text of ``documents``."""
    return license_notices(read(spark, sf_dir, "documents"))
