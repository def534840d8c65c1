"""License wording found by matching marked-up templates against a text's words.

A template is wording with two kinds of marks:

* ``[words]``: an optional region, which a text may leave out;
* ``{n}``: a replaceable region of up to n words of any kind, such as a holder's name.

Everything else is mandatory and must stand there word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from tidyfeed.llm.tasks import map_batches
from tidyfeed.llm.texts import text_bytes

#: Plain phrases: (label, wording).
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Wording with optional and replaceable regions: (label, template).
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files [the software] to deal in {3} software without restriction"),
    ("apache-2", "licensed under the apache license version 2 [0] [the license] you may not use this file "
                 "except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("gpl-2", "gnu general public license [as published by the free software foundation] [either] version 2"),
    ("gpl-3", "gnu general public license [as published by the free software foundation] [either] version 3"),
    ("cc-by-nc", "creative commons attribution noncommercial [{1}] {1} international license"),
]

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")

_WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass
class Automaton:
    """A template's states. State 0 starts, the last accepts."""

    label: str
    words: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    any_word: list[int | None] = field(default_factory=lambda: [None])
    skips: list[list[int]] = field(default_factory=lambda: [[]])
    needed: list[bytes] = field(default_factory=list)

    def grow(self) -> int:
        self.words.append({})
        self.any_word.append(None)
        self.skips.append([])
        return len(self.words) - 1

    def reach(self, states: set[int]) -> set[int]:
        """``states`` and all that follow without reading a word."""
        found, todo = set(states), list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return found

    def match(self, words: list[bytes], start: int) -> int | None:
        """End of the longest match that begins at ``start``, or None."""
        states, end, accept = self.reach({0}), None, len(self.words) - 1
        for at in range(start, len(words)):
            following = {self.words[s].get(words[at], self.any_word[s]) for s in states} \
                | {self.any_word[s] for s in states}
            states = self.reach(following - {None})
            if not states:
                break
            if accept in states:
                end = at + 1
        return end

    def starts(self) -> set[bytes] | None:
        """Words that can begin a match; None if any word can."""
        first = self.reach({0})
        if any(self.any_word[s] is not None for s in first):
            return None
        return {w for s in first for w in self.words[s]}


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of a template; its wording is lower-cased and split like the texts."""
    machine, opened, at = Automaton(label), [], 0
    for mark in re.findall(r"\[|\]|\{\d+\}|[^\[\]{}\s]+", template):
        if mark == "[":
            opened.append(at)
        elif mark == "]":
            begun, after = opened.pop(), machine.grow()
            machine.skips[at].append(after)
            machine.skips[begun].append(after)
            at = after
        elif mark[0] == "{":
            passed = [at]
            for _ in range(int(mark[1:-1])):
                machine.any_word[at] = machine.grow()
                at = machine.any_word[at]
                passed.append(at)
            after = machine.grow()
            for state in passed:
                machine.skips[state].append(after)
            at = after
        else:
            for word in _WORDS.findall(mark.encode().lower()):
                after = machine.grow()
                machine.words[at][word] = after
                at = after
                if not opened:
                    machine.needed.append(word)
    if opened or not machine.needed:
        raise ValueError(f"template of {label}: unclosed region or no mandatory word")
    return machine


def find_places(machine: Automaton, words: list[bytes], text: bytes) -> list[tuple[int, int]]:
    """(start, end) of every match, one for each start; ``text`` is the lower-cased whole text."""
    if not all(w in text for w in machine.needed):
        return []
    starts = machine.starts()
    if starts is None:
        tried = range(len(words))
    else:
        tried = [i for i, w in enumerate(words) if w in starts]
    return [(i, end) for i in tried if (end := machine.match(words, i)) is not None]


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] | None = None,
                  templates: list[tuple[str, str]] | None = None,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: where license phrases stand and which licenses its wording names.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from ``phrases`` alone;
    ``labels`` adds those of ``templates``. ``score`` is the share of the text's words that belong
    to license wording: near 1 for a license file, small for a mention. Words are runs of ASCII
    letters and digits and non-ASCII characters, with A-Z lower-cased.

    Null and empty texts have no words, null places, empty labels and score 0. Repeated rows and
    null ids are kept, other columns are ignored.
    """
    base = [compile_template(*p) for p in (PHRASES if phrases is None else phrases)]
    more = [compile_template(*t) for t in (TEMPLATES if templates is None else templates)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_scan_text(raw.lower(), base, more) for raw in text_bytes(batch.column(1))]
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    rows = docs.selectExpr(f"cast(`{doc_id}` as bigint) doc_id", f"`{text}` text")
    return map_batches(rows, scan, SCHEMA)


def _scan_text(text: bytes, base: list[Automaton], more: list[Automaton]) -> tuple:
    words = _WORDS.findall(text)
    places = {kind: [(m.label, *p) for m in machines for p in find_places(m, words, text)]
              for kind, machines in (("base", base), ("more", more))}
    starts = [start for _, start, _ in places["base"]]
    found = places["base"] + places["more"]
    covered = {i for _, start, end in found for i in range(start, end)}
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for label, *_ in places["base"]})),
            ",".join(sorted({label for label, *_ in found})),
            len(covered) / len(words) if words else 0.0)
