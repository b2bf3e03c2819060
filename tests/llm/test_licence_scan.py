from __future__ import annotations

import random
import re

from depotally.llm.licence_scan import NOTICES, PHRASES, LicenceFinder, SuffixAutomaton, scan_licences, words_of
from tests.llm.rows import ODD_DOCUMENTS, documents

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def phrase_places(text: str | None) -> list[tuple[int, str]]:
    words = WORD.findall(lowered(text))
    return [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
            if words[k:k + len(phrase.split())] == phrase.split()]


def test_automaton_knows_every_run():
    rng = random.Random(0)
    for _ in range(200):
        sequences = [[rng.randint(1, 3) for _ in range(rng.randint(1, 8))] for _ in range(3)]
        automaton = SuffixAutomaton(sequences)
        text = [rng.randint(1, 4) for _ in range(20)]

        def places(run: list[int]) -> set:
            return {(k, e) for k, s in enumerate(sequences) for e in range(len(run), len(s) + 1)
                    if s[e - len(run):e] == run}

        expected = [(e, e - b) for b in range(20) for e in range(b + 1, 21)
                    if places(text[b:e]) and (b == 0 or not places(text[b - 1:e])) and (e == 20 or not places(text[b:e + 1]))]
        found = automaton.longest_runs(text, 1)
        assert [(e, n) for e, n, _ in found] == sorted(expected)
        assert all(automaton.ends[s] == places(text[e - n:e]) for e, n, s in found)


def test_phrases_equal_a_plain_search(spark):
    rows = ODD_DOCUMENTS + [
        (20, "CC BY cc-by 4.0, all  rights\nreserved; ALL RIGHTS RESERVED"), (21, "cc bye, all right reserved"),
        (22, "the GNU General Public License and ccby"), (23, "éCC BY CCé by cc BYé")]
    found = {(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
             for r in scan_licences(documents(spark, rows)).collect()}
    expected = set()
    for doc_id, text in rows:
        places = phrase_places(text)
        expected.add((doc_id, len(WORD.findall(lowered(text))), len(places), min((p for p, _ in places), default=None),
                      max((p for p, _ in places), default=None), ",".join(sorted({label for _, label in places}))))
    assert found == expected


def test_changed_notices_are_found():
    finder = LicenceFinder(NOTICES, PHRASES)
    for label, notice in NOTICES:
        words = words_of(notice.encode())
        assert label in {s[0] for s in finder.find([b"x", *words, b"y"])[1]}
        if len(words) > 12:
            changed = [*words[:6], b"changed", *words[7:]]
            spans = finder.find([b"of", b"the", *changed, b"the"])[1]
            assert any(s[0] == label and s[3] > 0.75 for s in spans)
    assert finder.find(words_of(b"you may use the work in the following files and the source of this law"))[1] == []


def test_scores_and_labels(spark):
    rows = [(1, "Text.\nReleased under the MIT License."), (2, "all rights reserved"), (3, "plain text")]
    found = {r.doc_id: (r.labels, r.score) for r in scan_licences(documents(spark, rows)).collect()}
    assert found == {1: ("mit", 1.0), 2: ("reserved", 0.5), 3: ("", 0.0)}
