"""Finding licence statements in whole documents.

The words of all licence notices below go into one generalised suffix automaton,
which recognises every run of words that stands in any of them.  A document is
streamed through it once; at each word the automaton's state tells the longest
run ending there (the matching statistics).  Runs of some length are then
chained: pieces that follow each other both in the document and in a notice,
with little between them, form one span, which counts if it covers most of the
notice.  So notices are found with words changed, added or left out.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from depotally.llm.documents import byte_table, id_and_bytes, map_columns, once_per_process
from depotally.sources.catalog import read_table

# Short phrases that always count, wherever their words stand one after another.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Customary notices by which works state their licence.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("bsd", "Released under the BSD License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Text is available under the Creative Commons Attribution-ShareAlike License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

SHORTEST_RUN = 3  # words a run needs to take part in a chain
LARGEST_GAP = 6  # words that may stand between two runs of a chain
COVERED = 0.75  # share of a notice's words that a chain has to match

WORD_BYTES = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyz")


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and anything outside ASCII."""
    return text.translate(WORD_BYTES).split()


class SuffixAutomaton:
    """All runs of tokens of several sequences; each state knows where its longest run ends in them."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, tokens in enumerate(sequences):
            last = 0
            for end, token in enumerate(tokens, 1):
                last = self._extend(last, token)
                self.ends[last].add((number, end))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()

    def _state(self, length: int, transitions: dict[int, int], link: int) -> int:
        self.next.append(transitions)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, token: int) -> int:
        """The state for `state`'s longest run followed by `token`, apart from longer runs' state."""
        target = self.next[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, token)
        return new

    def longest_runs(self, tokens: list[int], shortest: int) -> list[tuple[int, int, int]]:
        """(end, length, state) of each run in `tokens` that neither side can extend."""
        state = length = 0
        runs = []
        for at, token in enumerate([*tokens, 0]):
            if token not in self.next[state]:
                if length >= shortest:
                    runs.append((at, length, state))
                while state and token not in self.next[state]:
                    state = self.link[state]
                length = self.length[state]
            if token in self.next[state]:
                state, length = self.next[state][token], length + 1
        return runs


class LicenceFinder:
    """Licence statements in lists of words."""

    def __init__(self, notices: list[tuple[str, str]], phrases: dict[str, str]):
        notice_words = [words_of(text.encode()) for _, text in notices]
        phrase_words = [words_of(phrase.encode()) for phrase in phrases]
        self.codes: dict[bytes, int] = {}
        for words in [*notice_words, *phrase_words]:
            for word in words:
                self.codes.setdefault(word, len(self.codes) + 1)
        self.labels = [label for label, _ in notices]
        self.sizes = [len(words) for words in notice_words]
        self.phrases = [([self.codes[w] for w in words], label)
                        for words, label in zip(phrase_words, phrases.values(), strict=True)]
        self.automaton = SuffixAutomaton([[self.codes[w] for w in words] for words in notice_words])

    def find(self, words: list[bytes]) -> tuple[dict[str, list[int]], list[tuple[str, int, int, float]]]:
        """Places of each phrase's label, and notices as (label, first word, end word, share covered)."""
        codes = np.fromiter(map(self.codes.get, words, repeat(0)), np.int16, len(words))
        # Notices and phrases consist of known words only, so only runs of those are looked at.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], codes > 0, [False]))))
        places: dict[str, list[int]] = {}
        runs = []
        for first, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - first < 2:
                continue
            known = codes[first:end].tolist()
            for phrase, label in self.phrases:
                for k in range(len(known) - len(phrase) + 1):
                    if known[k] == phrase[0] and known[k:k + len(phrase)] == phrase:
                        places.setdefault(label, []).append(first + k)
            if len(known) >= SHORTEST_RUN:
                runs += [(first + at, n, s) for at, n, s in self.automaton.longest_runs(known, SHORTEST_RUN)]
        return places, self.chains(runs)

    def chains(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Join runs that follow each other in the document and in one notice."""
        spans = []
        open_chains: dict[int, tuple[int, int, int, int]] = {}  # notice: first word, end, end in notice, words matched

        def close(notice: int) -> None:
            first, end, _, matched = open_chains.pop(notice)
            if matched >= COVERED * self.sizes[notice]:
                spans.append((self.labels[notice], first, end, min(1.0, matched / self.sizes[notice])))

        for end, length, state in runs:
            for notice, notice_end in sorted(self.automaton.ends[state]):
                if chain := open_chains.get(notice):
                    first, last, last_in_notice, matched = chain
                    # What two runs share counts once.
                    shared = max(0, last - (end - length), last_in_notice - (notice_end - length))
                    if shared < length and notice_end > last_in_notice and end - length - last <= LARGEST_GAP:
                        open_chains[notice] = (first, end, notice_end, matched + length - shared)
                        continue
                    if matched >= COVERED * self.sizes[notice] or end - length - last > LARGEST_GAP or length > matched:
                        close(notice)
                    else:
                        continue
                open_chains[notice] = (end - length, end, notice_end, length)
        for notice in list(open_chains):
            close(notice)
        return sorted(spans, key=lambda s: (s[1], s[2], s[0]))


@once_per_process
def finder() -> LicenceFinder:
    return LicenceFinder(NOTICES, PHRASES)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of each row of `docs`.

    Returns doc_id, n_words, n_base (places of the phrases), first_word and last_word (their smallest
    and largest start; null without any), base_labels, labels (of phrases and notices), score (the
    largest share of a notice found; 0.5 if there are phrases only; else 0) and spans
    ("label:first word:end word", comma-joined).  Null and empty texts have no words.  Repeated rows
    and null ids are kept as they are.
    """
    def start():
        find = finder().find

        def scan(ids: list, texts: list[bytes]) -> dict[str, list]:
            rows = []
            for text in texts:
                words = words_of(text)
                places, spans = find(words)
                starts = [s for own in places.values() for s in own]
                rows.append((
                    len(words), len(starts), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(places)), ",".join(sorted({*places, *(s[0] for s in spans)})),
                    max([0.5 * bool(starts), *(s[3] for s in spans)]),
                    ",".join(f"{label}:{first}:{end}" for label, first, end, _ in spans)))
            return {"doc_id": ids} | {k: [r[i] for r in rows] for i, k in enumerate(list(columns)[1:])}
        return scan

    columns = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(),
               "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
               "spans": pa.string()}
    return map_columns(id_and_bytes(docs), start, columns)


def query_licence_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence statements in every document."""
    return scan_licences(read_table(spark, base_dir, "documents"))
