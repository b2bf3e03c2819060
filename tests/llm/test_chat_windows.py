from __future__ import annotations

import re
from hashlib import sha256

from depotally.llm.chat_windows import conversation_digests, format_conversations
from tests.helpers import assert_same_rows

TURNS = "conv_id long, turn int, role string, text string, window int, loss string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, 5, "x") for r in rows], TURNS)


def expected(rows):
    """Digests per conversation, straight from its rows."""
    found = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, -1 if r[1] is None else r[1],
                                                                 r[2] or "", r[3] or "")):
        turns, loss, n = found.get(conv_id, ("", "", 0))
        found[conv_id] = (f"{turns}{role or ''}\n{text or ''}\n", loss + ((text or "") if role == "assistant" else ""), n + 1)
    return [(c, n, sha256(t.encode()).hexdigest(), len(x), sha256(x.encode()).hexdigest())
            for c, (t, x, n) in found.items()]


def check(spark, rows, **limits):
    windows = format_conversations(frame(spark, rows), **limits)
    assert_same_rows(conversation_digests(windows).drop("formatted_chars").collect(), expected(rows))
    return windows.orderBy("conv_id", "section", "window").collect()


def test_round_trip_of_odd_rows(spark):
    # made-up turns with the template's own marks, escaped ones, nulls, ties and repeats
    marks = ["<turn>user\nhi</turn>\n", "<\\turn>", "<\\\\/turn>", "\\### Assistant: </turn> ok", "<", "turn>", "", None,
             "½ 東京 \U0001F600\n\n", "</turn", "$1 \\ \\$1"]
    rows = [(1, k, ("system", "user", "assistant", None)[k % 4], t) for k, t in enumerate(marks * 3)]
    rows += [(2, 0, "a%0A%25\n<turn>b", "x"), (2, 0, "assistant", "same"), (2, 0, "assistant", "same"), (2, None, "user", "q")]
    rows += [(None, 0, "user", "no id"), (None, 1, "assistant", "none"), (3, 5, "assistant", "word " * 9000)]
    rows += [(4, 10 ** 9, "user", "far"), (4, -3, "system", "near"), (4, 2, "assistant", "middle")]
    check(spark, rows)
    check(spark, rows, tokens=60, history=20)
    assert format_conversations(frame(spark, [])).count() == 0


def test_windows_keep_to_their_budget(spark):
    rows = [(1, 0, "system", "be brief")] + [
        (1, k, "assistant" if k % 2 == 0 else "user", f"t{k} " + "word " * (k * 7 % 23)) for k in range(1, 1400)]
    windows = check(spark, rows, tokens=120, history=40)
    seen = []
    for w in windows:
        turns = re.findall(r"<turn>(\w+)\n(.*?)</turn>\n", w.text)
        assert len(re.findall(r"\w+|[^\s\w]", w.text)) <= 120
        assert turns[0] == ("system", "be brief")
        new = re.findall(r"<turn>(\w+)\n(.*?)</turn>\n", w.text[w.new_from:])
        assert [w.text[s.start:s.start + s.length] for s in w.loss] == [t for r, t in new if r == "assistant"]
        if seen:
            repeated = turns[1:len(turns) - len(new)]
            assert repeated == seen[len(seen) - len(repeated):] and repeated
        seen += new
    assert len(windows) > 100 and {w.section for w in windows} == {0, 1, 2}
    assert len(seen) == len(rows)
