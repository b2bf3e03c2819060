from __future__ import annotations

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from depotally.llm.personal_data import digest, find_personal_data, learn, mask_personal_data, query_personal_data
from tests.llm.rows import ODD_DOCUMENTS, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def accepted(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def fixed_spans(text: str | None) -> str:
    spans = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if accepted(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


# Everything below that looks like personal data is made up for the tests.
INVENTED = [
    "mail a.b@example.com or c@d.e_f@g.h, not @x.y nor a@b",
    "hosts 10.0.0.1 and 256.1.1.1 and 1.2.3.4.5.6.7.8 and 001.02.3.255",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 4598658187051326",
    "call +1 (537) 555-9412 or +49 30 1234567 or +1 2 or (348) 555-6390",
    "é— password=5aaa9ac60bfe74b24b and token = \"f699e44f19092102589454a79f5d9b63dbf9557a\" and ratio: ordinary words",
]


def test_fixed_kinds_equal_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["a", "@", ".", "b@c.d", "1", "25", "300", "4111111111111111", "+1", "-", " ", "(", "_", "é", "\n", "+44 ", "=", "x1"]
    rows = [*ODD_DOCUMENTS, *enumerate(INVENTED, 50),
            *((100 + k, "".join(rng.choices(parts, k=rng.randint(1, 25)))) for k in range(1500)),
            (9000, "a" * 5000 + "1" * 5000 + "@"), (9001, "1." * 20000), (9002, "a@b" + ".c" * 20000)]
    found = find_personal_data(documents(spark, rows)).select(
        "doc_id", digest(F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))).alias("found")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((i, fixed_spans(t)) for i, t in rows), key=str)


def test_table(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in query_personal_data(spark, sf001).collect():
        expected = fixed_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(s.startswith(k + ":") for s in expected.split(",")) for k in PATTERNS]
        assert set(filter(None, expected.split(","))) <= set(row.spans.split(","))


def test_secrets_are_learnt_and_masked(spark):
    rng = random.Random(2)
    rows = [(k, f"the login password={rng.getrandbits(72):018x} works") for k in range(60)]
    rows += [(100 + k, f"{rng.choice(['chapter', 'note', 'section'])}: introduction follows") for k in range(60)]
    rows += [(300, INVENTED[0]), (301, None), (302, "")]
    docs = documents(spark, rows)
    masked = {r.doc_id: r for r in mask_personal_data(docs).collect()}
    assert all(masked[k].text == "the login [secret] works" for k in range(60))
    assert all(masked[100 + k].text == rows[60 + k][1] for k in range(60))
    assert masked[300].text == "mail [email] or [email][email], not @x.y nor a@b"
    assert masked[301].text is None and masked[302].text == "" and masked[301].source == "s"
    assert mask_personal_data(docs).columns == docs.columns


def test_long_names_long_values_and_dotted_tokens_are_masked_whole(spark):
    rng = random.Random(3)

    def key(length: int) -> str:
        return "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGH0123456789", k=length))

    # All keys are made up for the test.
    rows = [(k, f"the login password={key(18)} works") for k in range(60)]
    rows += [(100 + k, f"{rng.choice(['chapter', 'note', 'section'])}: introduction.follows here") for k in range(60)]
    rows += [(200, f"set aws_secret_access_key = {key(40)} first"), (201, f"set token={key(1000)} first"),
             (202, f"set token: '{key(36)}.{key(120)}.{key(43)}'. Then go"), (203, f"run --token={key(40)} now"),
             (204, f"set token=ab.{key(40)} first")]
    masked = {r.doc_id: r.text for r in mask_personal_data(documents(spark, rows)).collect()}
    assert [masked[k] for k in range(200, 205)] == [
        "set [secret] first", "set [secret] first", "set [secret]. Then go", "run --[secret] now", "set [secret] first"]
    assert all(masked[100 + k] == rows[60 + k][1] for k in range(60))


def test_long_runs_stay_fast(spark):
    rows = [(k, part * 200_000) for k, part in enumerate(["a", "a-", "a--", "ab_", "abc=", "abc:a.", "-", "a.", "abc=a"])]
    assert find_personal_data(documents(spark, rows)).where(F.size("spans") >= 0).count() == len(rows)


def test_empty_table(spark):
    none = documents(spark, []).limit(0)
    assert learn(none) == [] and find_personal_data(none).count() == 0 == mask_personal_data(none).count()


def test_texts_with_many_matches_stay_fast(spark):
    """Addresses and tokens are made up for the test."""
    lines = [f"é{k} a{k}@b.org 10.0.{k % 256}.7 x" for k in range(50_000)]
    docs = documents(spark, [(1, "\n".join(lines))])
    start = time.monotonic()
    spans = find_personal_data(docs).first().spans
    text = mask_personal_data(docs).first().text
    assert time.monotonic() - start < 60
    assert len(spans) == 100_000
    assert text == "\n".join(f"é{k} [email] [ip] x" for k in range(50_000))
