"""Find licence statements by a positional index of their rare words.

The index is a table of statement templates, each with a mandatory phrase. The two
words of the phrase with the highest inverse document frequency among all templates
have postings: the template, and where in the phrase the word stands. Each place of
such a word in a document implies a start of the phrase. Starts that both words imply
remain, and there the phrase must stand word for word. No text that has the phrase
lacks its rare words, so no statement is missed. The share of all the template's words
found at their places is the match's score.

All steps are Spark expressions on single rows, and their number does not depend on
the number of templates. Documents without any rare word, nearly all, only pay for
splitting off their words.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A statement in lower-case words; ``phrase``, a part of it, must be there whole."""

    label: str
    text: str
    phrase: str

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def phrase_at(self) -> int:
        n = len(self.phrase.split())
        return next(i for i in range(len(self.words)) if self.words[i:i + n] == self.phrase.split())


#: Phrases that name a licence wherever they stand.
PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)

#: Usual statements of common licences.
STATEMENTS = (
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("artistic", "under the terms of the artistic license 2 0", "artistic license"),
    Template("boost", "distributed under the boost software license version 1 0", "boost software license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("bsd", "released under the bsd license", "bsd license"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license",
             "creative commons attribution"),
    Template("cc0", "cc0 1 0 universal public domain dedication", "public domain dedication"),
    Template("cddl", "common development and distribution license", "common development and distribution license"),
    Template("cecill", "governed by the cecill license", "cecill license"),
    Template("epl", "made available under the terms of the eclipse public license 2 0", "eclipse public license"),
    Template("eupl", "licensed under the european union public licence", "european union public licence"),
    Template("gfdl", "under the terms of the gnu free documentation license", "free documentation license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "permission to use copy modify and or distribute this software"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy",
             "permission is hereby granted free of charge"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("odbl", "made available under the open database license", "open database license"),
    Template("ofl", "licensed under the sil open font license version 1 1", "open font license"),
    Template("ogl", "contains public sector information licensed under the open government licence v3 0",
             "open government licence"),
    Template("psf", "python software foundation license version 2", "python software foundation license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the authors",
             "without any express or implied warranty in no event will the authors"),
)

#: A table of templates becomes part of the plan, so it may have this many rows.
MOST_TEMPLATES = 1_000

#: A start is one number: the template in the bits above these, below them the first word of the phrase plus BEFORE,
#: because a rare word near the start of a text can imply a start before it.
PLACE_BITS, BEFORE = 40, 1 << 20


def read_templates(table: DataFrame) -> tuple[Template, ...]:
    """Templates from rows of (label, text, phrase) in lower-case words."""
    rows = table.select("label", "text", "phrase").distinct().limit(MOST_TEMPLATES + 1).collect()
    if len(rows) > MOST_TEMPLATES:
        raise ValueError(f"more than {MOST_TEMPLATES} licence templates")
    return tuple(Template(*r) for r in sorted(rows))


def rare_words(templates: tuple[Template, ...]) -> list[tuple[str, str]]:
    """For each template, the two words of its phrase that the fewest templates have, the longest among equals.

    A phrase of one word has it twice.
    """
    spread = Counter(w for t in templates for w in set(t.words))
    idf = {w: math.log(len(templates) / n) for w, n in spread.items()}
    ranked = [sorted(set(t.phrase.split()), key=lambda w: (-idf[w], -len(w), w)) for t in templates]
    return [(words[0], words[min(1, len(words) - 1)]) for words in ranked]


def _postings(templates: tuple[Template, ...], words: list[str]) -> dict[str, list[int]]:
    """For each word, what to add to its place in a text to get the starts that it implies."""
    postings = defaultdict(list)
    for k, (template, word) in enumerate(zip(templates, words, strict=True)):
        for i, w in enumerate(template.phrase.split()):
            if w == word:
                postings[word].append((k << PLACE_BITS) + BEFORE - i)
    return postings


def _implied_starts(postings: dict[str, list[int]]) -> Column:
    """Starts implied by the words of ``known``, an array of (at, word)."""
    index = F.create_map(*[x for w, adds in postings.items() for x in (F.lit(w), F.array(*[F.lit(a) for a in adds]))])
    return F.flatten(F.transform("known", lambda k: F.transform(
        F.coalesce(index[k["word"]], F.array().cast("array<bigint>")), lambda add: k["at"] + add)))


def _in_place(expected: Column, start: Column) -> Column:
    """How many of the expected words stand in ``words`` from ``start`` on."""
    return F.size(F.filter(expected, lambda w, i: F.coalesce(F.get("words", start + i) == w, F.lit(False))))


def _matches(templates: tuple[Template, ...], rare: list[tuple[str, str]]) -> Column:
    """Matches of all templates, from the columns ``words`` and ``known`` (places of rare words)."""
    table = F.array(*[F.struct(
        F.lit(t.label).alias("label"), F.lit(t in PHRASES).alias("named"), F.lit(t.phrase_at).alias("phrase_at"),
        F.split(F.lit(t.phrase), " ").alias("phrase"), F.split(F.lit(t.text), " ").alias("words")) for t in templates])
    first, second = (_implied_starts(_postings(templates, list(words))) for words in zip(*rare, strict=True))
    starts = F.transform(F.array_intersect(first, second), lambda s: F.struct(
        F.get(table, F.shiftright(s, PLACE_BITS).cast("int")).alias("template"),
        (s.bitwiseAND((1 << PLACE_BITS) - 1) - BEFORE).cast("int").alias("first_word")))
    standing = F.filter(starts, lambda s: _in_place(s["template"]["phrase"], s["first_word"]) == F.size(s["template"]["phrase"]))
    return F.transform(standing, lambda s: F.struct(
        s["template"]["label"].alias("label"), s["template"]["named"].alias("named"),
        s["first_word"].cast("long").alias("first_word"),
        (_in_place(s["template"]["words"], s["first_word"] - s["template"]["phrase_at"])
         / F.size(s["template"]["words"])).alias("score")))


def find_licences(docs: DataFrame, statements: tuple[Template, ...] = STATEMENTS) -> DataFrame:
    """Licence phrases and statements of every document.

    Reads ``doc_id`` and ``text``; other columns are ignored. Words are lower-cased
    (A-Z only) runs of ASCII letters, digits and non-ASCII characters. Returns one row
    per input row: doc_id, n_words, and matches, an array of (label, named, first_word,
    score). ``named`` tells the fixed phrases from the statements, and words count from
    0. A null or empty text has no words and no matches. ``read_templates`` makes
    ``statements`` from a table.
    """
    templates = PHRASES + statements
    rare = rare_words(templates)
    line = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))
    rows = docs.select("doc_id", line.alias("line"))
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    rows = rows.select("doc_id", "line", F.split(F.lower("line"), " ").alias("lower"),
                       F.when(F.col("line") == "", 0).otherwise(spaces + 1).cast("long").alias("n_words"))
    likely = F.arrays_overlap("lower", F.array(*[F.lit(w) for w in sorted({w for w, _ in rare})]))
    small = F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    rows = rows.select("doc_id", "n_words", F.when(likely, F.split(small, " ")).alias("words"))
    known = F.filter(F.transform("words", lambda w, i: F.struct(i.cast("long").alias("at"), w.alias("word"))),
                     lambda k: k["word"].isin(sorted({w for pair in rare for w in pair})))
    rows = rows.select("doc_id", "n_words", "words", known.alias("known"))
    nothing = F.array().cast("array<struct<label: string, named: boolean, first_word: bigint, score: double>>")
    return rows.select("doc_id", "n_words", F.when(F.size("known") > 0, _matches(templates, rare)).otherwise(nothing)
                       .alias("matches"))
