"""Find licence notices and licence texts in documents.

Licences are described by templates: wording that must be there word for word,
``[[...]]`` around what may be left out, and ``<<n>>`` where up to ``n`` words of
any kind may stand, such as a holder's name. All templates together are compiled into
one automaton over words. It is run from every word that can begin a template,
and reports each template whose mandatory wording it has read completely.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import Carried

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
MARKUP = re.compile(r"\[\[|\]\]|<<(\d+)>>|" + WORD.pattern)
#: States of the automaton that a worker remembers.
REMEMBERED_STATES = 100_000


class Template(NamedTuple):
    label: str
    markup: str
    #: A short mention, rather than a notice or a whole licence.
    mention: bool = False


MENTIONS = [
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
]

_WARRANTY = (
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of "
    "merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable "
    "for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection "
    "with the software or the use or other dealings in the software"
)
_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions "
    "are met [[1]] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "[[2]] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in "
    "the documentation and or other materials provided with the distribution"
)
_GNU = "gnu {} [[public]] license [[as published by the free software foundation]] [[either]] {}"

#: The notices by which works commonly name their licence, and the full texts of short licences.
NOTICES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
             "files the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
             "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so "
             "subject to the following conditions the above copyright notice and this permission notice [[including the next paragraph]] shall be "
             f"included in all copies or substantial portions of the software {_WARRANTY}"),
    Template("mit", "spdx license identifier mit"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
             "that the above copyright notice and this permission notice appear in all copies"),
    Template("bsd-3-clause", f"{_BSD_CONDITIONS} [[3]] neither the name of <<12>> nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission"),
    Template("bsd-2-clause", f"{_BSD_CONDITIONS} this software is provided by"),
    Template("apache-2", "licensed under the apache license [[version]] 2 [[0]]"),
    Template("apache-2", "spdx license identifier apache 2 0"),
    *(Template("gpl-2", _GNU.format("general", version)) for version in ("[[version]] 2", "v2")),
    *(Template("gpl-3", _GNU.format("general", version)) for version in ("[[version]] 3", "v3")),
    *(Template("lgpl-2.1", _GNU.format("lesser general", version)) for version in ("[[version]] 2 1", "v2 1")),
    *(Template("lgpl-3", _GNU.format("lesser general", version)) for version in ("[[version]] 3", "v3")),
    *(Template("agpl-3", _GNU.format("affero general", version)) for version in ("[[version]] 3", "v3")),
    Template("mpl-2", "subject to the terms of the mozilla public license [[v]] [[version]] 2 0"),
    Template("cc-by", "licensed under [[a]] [[the]] cc by [[license]] 4 0"),
    Template("cc-by", "licensed under [[a]] [[the]] creative commons attribution 4 0"),
    Template("cc-by-sa", "licensed under [[a]] [[the]] cc by sa"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc0", "cc0 1 0 universal"),
    Template("all-rights-reserved", "copyright [[c]] <<8>> all rights reserved"),
]


def words(text: str | None) -> list[str]:
    """Letters A-Z in lower case; every run of letters, digits and characters beyond ASCII is a word."""
    return WORD.findall((text or "").translate(LOWER))


class Automaton:
    """All templates as one automaton over words.

    Each state is the set of places in the templates that the words read so
    far can have led to. States are worked out when a text first reaches them.
    """

    def __init__(self, templates: list[Template]):
        self.templates = templates
        #: Per place: the word it needs (None: any word), and the places that can follow.
        self.needs: list[str | None] = []
        self.follows: list[set[int]] = []
        self.ends: dict[int, int] = {}
        first: set[int] = set()
        for number, template in enumerate(templates):
            begin, last = self._compile(template.markup)
            if not last or any(self.needs[p] is None for p in begin):
                raise ValueError(f"template must begin with a word: {template.markup[:60]}")
            first |= begin
            self.ends |= dict.fromkeys(last, number)
        self.vocabulary = {w for w in self.needs if w is not None}
        self.begin = frozenset(first)
        self.openers = {self.needs[p] for p in first}
        self.steps: dict[tuple[frozenset[int], str | None], tuple[frozenset[int], tuple[int, ...]]] = {}

    def _compile(self, markup: str) -> tuple[set[int], set[int]]:
        """Adds a template's places; returns those it can begin with and those it can end with."""
        begin: set[int] = set()
        #: Places after which the next one may come; START stands for the beginning.
        start = -1
        open_ends, optional = {start}, []

        def place(word: str | None) -> None:
            nonlocal open_ends
            at = len(self.needs)
            self.needs.append(word)
            self.follows.append(set())
            for before in open_ends:
                (begin if before == start else self.follows[before]).add(at)
            open_ends = {at}

        for token in MARKUP.finditer(markup):
            if token[0] == "[[":
                optional.append(set(open_ends))
            elif token[0] == "]]":
                open_ends |= optional.pop()
            elif token[1]:
                skipped = set(open_ends)
                for _ in range(int(token[1])):
                    place(None)
                    skipped |= open_ends
                open_ends = skipped
            else:
                place(token[0])
        if optional or start in open_ends:
            raise ValueError(f"unclosed or wholly optional template: {markup[:60]}")
        return begin, open_ends

    def _step(self, state: frozenset[int], word: str | None) -> tuple[frozenset[int], tuple[int, ...]]:
        """The places that can follow once ``word`` is read, and the templates that end with it."""
        if len(self.steps) > REMEMBERED_STATES:
            self.steps.clear()
        read = [p for p in state if self.needs[p] is None or self.needs[p] == word]
        after = frozenset().union(*(self.follows[p] for p in read))
        found = self.steps[state, word] = after, tuple(sorted({self.ends[p] for p in read if p in self.ends}))
        return found

    def scan(self, text: list[str]) -> Iterator[tuple[int, int, int]]:
        """(template, start, end) of every place; of several ends with one start, the last counts."""
        known = [w if w in self.vocabulary else None for w in text]
        for start, word in enumerate(known):
            if word not in self.openers:
                continue
            state, at, found = self.begin, start, {}
            while state and at < len(known):
                state, ended = self.steps.get((state, known[at])) or self._step(state, known[at])
                at += 1
                found |= dict.fromkeys(ended, at)
            for template, end in found.items():
                yield template, start, end


def _scan(templates: list[Template]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(templates)
        for batch in batches:
            counts, covered, found = [], [], []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                split = words(text)
                places = sorted((s, e, templates[t].label, templates[t].mention) for t, s, e in automaton.scan(split))
                reach = total = 0
                for start, end, *_ in places:
                    total += max(end - max(start, reach), 0)
                    reach = max(reach, end)
                counts.append(len(split))
                covered.append(total)
                found.append([dict(zip(("start", "end", "label", "mention"), place)) for place in places])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("mention", pa.bool_())]))
            columns = [pa.array(counts, pa.int64()), pa.array(covered, pa.int64()), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "n_words", "n_covered", "places"])

    return run


def scan(documents: DataFrame, text: str = "text", templates: list[Template] | None = None) -> DataFrame:
    """``documents`` with what licences their texts name or hold.

    * ``places``: every place with its first word, the word after its last one, its ``label`` and whether it is a mere
      ``mention``, in the order of the text. Words count from 0. Places may overlap.
    * ``n_words``, ``n_covered``: words of the text, and how many of them lie in such places.

    A column of the input with one of these names is replaced. Null and empty texts have no words and no places.
    Repeated rows are scanned each on its own.
    """
    templates = [*MENTIONS, *NOTICES] if templates is None else templates
    carried = Carried(documents)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.frame.schema)
    added = "n_words long, n_covered long, places array<struct<start: long, end: long, label: string, mention: boolean>>"
    scanned = carried.frame.withColumn("scanned", F.col(carried[text])).mapInArrow(_scan(templates), f"{schema}, {added}")
    return carried.restore(scanned, **{c: F.col(c) for c in ("n_words", "n_covered", "places")})
