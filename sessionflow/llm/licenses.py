"""Find licence notices in texts by matching template markup.

A template is the wording of a licence in which ``<<beginOptional>>`` and
``<<endOptional>>`` enclose words that may be left out, and ``<<var>>`` (or
``<<var;name=...>>``) stands for a name or address of any wording.  Templates are
compiled to automata over words.  A text has the licence where all mandatory
words stand in their order, with nothing between them that the markup does not
allow.  Case, punctuation and line breaks never matter.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import map_texts, read_documents

# Names that are themselves a notice wherever their words stand together.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Most words that a replaceable region stands for.
REPLACEABLE_WORDS = 40

TEMPLATES = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name="software">>
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to
        use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be
        included in all copies or substantial portions of the Software.""",
    "isc": """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "bsd-2-clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.
        <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution. This software is provided by""",
    "bsd-3-clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.
        <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution. <<beginOptional>>3.<<endOptional>> Neither the name of <<var;name="organization">> may
        be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-2.0": """
        under <<beginOptional>>the terms of<<endOptional>> the GNU General Public License<<beginOptional>> as
        published by the Free Software Foundation<<endOptional>><<beginOptional>>, either<<endOptional>> version 2""",
    "gpl-3.0": """
        under <<beginOptional>>the terms of<<endOptional>> the GNU General Public License<<beginOptional>> as
        published by the Free Software Foundation<<endOptional>><<beginOptional>>, either<<endOptional>> version 3""",
    "mpl-2.0": "subject to the terms of the Mozilla Public License, v<<beginOptional>>ersion<<endOptional>>. 2.0",
    "cc-by-4.0": """
        licensed under <<beginOptional>>a<<endOptional>><<beginOptional>> the<<endOptional>> CC BY 4.0""",
    "cc-by-sa-4.0": """
        licensed under <<beginOptional>>a<<endOptional>><<beginOptional>> the<<endOptional>> CC BY-SA 4.0""",
    "cc-by-nc-4.0": """
        licensed under <<beginOptional>>a<<endOptional>><<beginOptional>> the<<endOptional>> CC BY-NC 4.0""",
}

_TAG = re.compile(r"<<(beginOptional|endOptional|var)[^>]*>>")
# Small letters, digits and all bytes of other scripts make words; the rest parts them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """The text's words in UTF-8, A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class Template:
    """Automaton over the words of a licence; regions at its ends have no effect.

    Every word and every place of a replaceable region is a state.  ``follow``
    has the states that may come next; a state without a word takes any word.
    """

    def __init__(self, markup: str, replaceable: int = REPLACEABLE_WORDS):
        self.words: list[bytes | None] = []
        self.follow: list[list[int]] = []
        self.opening: list[bytes] = []
        # States that the next one may follow, at each depth of optional regions.
        before: set[int] = set()
        outside: list[set[int]] = []
        straight = True
        last = {-1}
        at = 0
        for tag in [*_TAG.finditer(markup), None]:
            for word in words_of(markup[at : tag.start() if tag else len(markup)]):
                if not outside and straight:
                    self.opening.append(word)
                if self.opening:
                    before = {self._state(word, before)}
                    last = last if outside else before
            if tag is None:
                break
            at = tag.end()
            straight = not self.opening
            if tag[1] == "beginOptional":
                outside.append(set(before))
            elif tag[1] == "endOptional":
                if not outside:
                    raise ValueError("endOptional without beginOptional")
                before |= outside.pop()
            elif self.opening:
                latest = set(before)
                for _ in range(replaceable):
                    latest = {self._state(None, latest)}
                    before |= latest
        if outside or not self.opening:
            raise ValueError("a template needs a word outside optional regions, and every region an end")
        self.last = last

    def _state(self, word: bytes | None, before: set[int]) -> int:
        self.words.append(word)
        self.follow.append([])
        for state in before:
            self.follow[state].append(len(self.words) - 1)
        return len(self.words) - 1

    def end_of_match(self, words: list[bytes], start: int) -> int | None:
        """Where the shortest match from ``start``, which has the opening words, ends."""
        at = start + len(self.opening)
        states = {len(self.opening) - 1}
        while not states & self.last:
            if at == len(words) or not states:
                return None
            states = {n for s in states for n in self.follow[s] if self.words[n] is None or self.words[n] == words[at]}
            at += 1
        return at


class LicenseFinder:
    """All phrases and templates, looked up in texts."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES):
        self.phrases = [(label, words_of(phrase)) for phrase, label in phrases.items()]
        self.templates = [(label, Template(markup)) for label, markup in templates.items()]

    def places(self, words: list[bytes]) -> list[tuple[str, bool, int, int]]:
        """Label, whether a phrase, first word and end of every place, in order of words."""
        joined = b" %b " % b" ".join(words)

        def starts(wanted: list[bytes]):
            needle, at, word = b" %b " % b" ".join(wanted), -1, 0
            while (found := joined.find(needle, at + 1)) >= 0:
                word += joined.count(b" ", max(at, 0), found)
                at = found
                yield word

        found = [(label, True, at, at + len(phrase)) for label, phrase in self.phrases for at in starts(phrase)]
        for label, template in self.templates:
            free = 0
            for at in starts(template.opening):
                if at >= free and (end := template.end_of_match(words, at)):
                    found.append((label, False, at, end))
                    free = end
        return sorted(found, key=lambda p: (p[2], p[3], p[0], p[1]))


def find_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES
) -> DataFrame:
    """Replace text by ``n_words`` and ``places``: label, phrase, start and end in words.

    ``phrase`` tells a phrase from a template.  Null and empty texts have no
    words and no places.  Other columns pass through, but for those that have
    the name of a new one, which it replaces.
    """
    columns = "n_words long, places array<struct<label: string, phrase: boolean, start: long, end: long>>"
    names = ("label", "phrase", "start", "end")

    def start():
        finder = LicenseFinder(phrases, templates)

        def run(texts: list[str]) -> list:
            counts, places = [], []
            for text in texts:
                words = words_of(text)
                counts.append(len(words))
                places.append([dict(zip(names, p, strict=True)) for p in finder.places(words)])
            return [counts, places]

        return run

    return map_texts(documents.drop("n_words", "places"), columns, start, at_a_time=64)


def _share_covered(places: Column, words: Column) -> Column:
    """Share of the words that lie in a place; places come in order of their start."""
    step = lambda done, p: F.struct(
        (done["covered"] + F.greatest(F.lit(0), p["end"] - F.greatest(done["end"], p["start"]))).alias("covered"),
        F.greatest(done["end"], p["end"]).alias("end"),
    )
    none = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(places, none, step, lambda done: done["covered"] / F.greatest(words, F.lit(1)))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all stored documents.

    Returns doc_id, the number of words, the number of phrases with the first
    and last word that one starts at, the labels of the phrases, those of all
    places, and the share of words that are licence wording.
    """
    found = find_licenses(read_documents(spark, folder).select("doc_id", "text"))
    named = F.filter("places", lambda p: p["phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id", "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda p: p["start"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        _share_covered(F.col("places"), F.col("n_words")).alias("score"),
    )
