"""Finding and masking personal data in whole documents, learnt without labelled examples.

Four kinds are defined by their format and always count.  Other candidates,
such as passwords and local phone numbers, look the same as harmless text, so
several weak labelers vote on every candidate: its format, a gazetteer of
tell-tale names, and the words before it.  Expectation-maximisation estimates
from the agreement of the votes how far each labeler can be trusted.  The
resulting probabilities train a classifier on the votes and the candidate's
looks, which decides about every span.

Votes and looks take few values, so what is learnt from is a small table of
counts of their combinations over all documents.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotally.llm.documents import id_and_text
from depotally.llm.expressions import indexes, let, running, total
from depotally.sources.catalog import read_table

# Formats that always count.  \G and the possessive quantifiers only keep long texts fast.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

# Candidates on which the labelers decide.
# A name, as in aws_secret_access_key, and a value of any length, which may have dots inside as web tokens have.
# The lookbehinds let a name start once only, so that long texts stay fast.
NAME = r"(?<![A-Za-z0-9_])(?<![A-Za-z_]-)(?=[A-Za-z_-]{3})[A-Za-z_]++(?:-[A-Za-z_]++)*+-*+"
VALUE = r"(?=(?:\.?[A-Za-z0-9+/_-]){8})[A-Za-z0-9+/_-]++(?:\.[A-Za-z0-9+/_-]++)*+"
SECRET = rf"""{NAME}\s?[=:]\s?["']?{VALUE}["']?"""
LOCAL_PHONE = r"(?<![0-9+-])\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9-])"
EXTRA_KINDS = ("secret", "local_phone")

SECRET_NAMES = r"(?i)^(?:[a-z_-]*[_-])?(password|passwd|pwd|passphrase|secret|token|api[_-]?key|access[_-]?key|auth)\b"
AREA_CODES = r"^\(?[2-9][0-8][0-9]"
SECRET_CUES = r"(?i)\b(login|user|credentials?|account|secret|key|export|set)\W*$"
PHONE_CUES = r"(?i)\b(call|phone|tel|telephone|mobile|cell|fax|contact)\W*$"
CONTEXT = 24
PIECE = 1000  # characters that are read at once to cut a text

SPANS = "array<struct<start:int,end:int,kind:string,value:string,before:string>>"

LABELERS = ("format", "gazetteer", "context")
LOOKS = ("kind", "length", "digits")
ROUNDS = 50


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The payment-card checksum: from the right, every second digit counts double, less nine if over nine."""
    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return total(F.transform(indexes(F.length(digits)), value)) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    """Whether a match of the format is in range; matches that aren't are dropped and not tried again."""
    if kind == "ip":
        part = r"0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
        return match.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return let(digits_of(match), lambda d: F.when(F.length(d).between(14, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits_of(match)).between(10, 15)
    return F.lit(True)


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Array of (start, end, kind, value, before) for each leftmost, non-overlapping match.

    The text between the matches gives their places.
    """
    def places(both: Column) -> Column:
        lengths = F.zip_with(F.slice(both["gaps"], F.lit(1), F.size(both["found"])), both["found"],
                             lambda gap, value: F.length(gap) + F.length(value))

        def span(value: Column, i: Column, before: Column) -> Column:
            gap = F.get(both["gaps"], i)
            start = F.get(before, i) + F.length(gap)
            return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), F.lit(kind).alias("kind"),
                            value.alias("value"), F.right(gap, F.lit(CONTEXT)).alias("before"))

        return let(running(lengths, lambda a, b: a + b), lambda before: F.transform(
            both["found"], lambda value, i: span(value, i, before)))

    both = F.struct(F.split(text, pattern, -1).alias("gaps"),
                    F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.filter(let(both, places), lambda s: valid(kind, s["value"]))


def candidates(text: Column) -> tuple[Column, Column]:
    """Spans that count by their format, and those that the labelers vote on."""
    none = F.array().cast(SPANS)
    has_digit = text.rlike("[0-9]")

    def where(present: Column, kind: str, pattern: str) -> Column:
        return F.when(present, matches(text, kind, pattern)).otherwise(none)

    base = F.concat(
        where(F.contains(text, F.lit("@")), "email", EMAIL),
        where(has_digit & text.rlike(r"[0-9]\.[0-9]"), "ip", IP),
        where(has_digit & text.rlike("[0-9][ -]?[0-9]"), "card", CARD),
        where(F.contains(text, F.lit("+")), "phone", PHONE))
    extra = F.concat(
        where(text.rlike("[=:]"), "secret", SECRET),
        where(has_digit & text.rlike("[0-9]-[0-9]"), "local_phone", LOCAL_PHONE))
    return base, extra


def votes_and_looks(span: Column) -> Column:
    """One text for the span's votes (1 yes, 0 no, - none) and looks, separated by blanks."""
    value, before = span["value"], span["before"]
    secret = span["kind"] == "secret"
    share = F.length(digits_of(value)) / F.length(value)

    def yes_no(column: Column) -> Column:
        return F.when(column, "1").otherwise("0")

    return F.concat_ws(
        " ",
        yes_no(F.when(secret, value.rlike("[0-9]") & value.rlike("[A-Za-z0-9]{8}[\"']?$")).otherwise(value.rlike("^\\(|-.*-"))),
        yes_no(F.when(secret, value.rlike(SECRET_NAMES)).otherwise(value.rlike(AREA_CODES))),
        F.when(before.rlike(SECRET_CUES) & secret | before.rlike(PHONE_CUES) & ~secret, "1").otherwise("-"),
        span["kind"],
        F.when(F.length(value) < 16, "short").when(F.length(value) < 32, "middling").otherwise("long"),
        F.when(share < 0.1, "few").when(share < 0.5, "some").otherwise("most"))


def estimate(counts: dict[tuple[str, ...], int]) -> dict[tuple[str, ...], float]:
    """Probability that candidates with such votes are personal data, by expectation-maximisation.

    Each labeler has one rate of yes votes among personal data and one among the rest, apart for each
    kind; labelers are taken as independent otherwise, and better than chance at first.
    """
    prior: dict[str, float] = defaultdict(lambda: 0.5)
    rates = defaultdict(lambda: (0.8, 0.2))  # (kind, labeler): yes votes among personal data and among the rest
    belief: dict[tuple[str, ...], float] = {}
    for _ in range(ROUNDS):
        for row in counts:
            odds = math.log(prior[row[3]] / (1 - prior[row[3]]))
            for k, vote in enumerate(row[:3]):
                yes, no = rates[row[3], k]
                odds += 0 if vote == "-" else math.log(yes / no) if vote == "1" else math.log((1 - yes) / (1 - no))
            belief[row] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        for kind in {row[3] for row in counts}:
            own = [(row, n) for row, n in counts.items() if row[3] == kind]
            real = sum(n * belief[row] for row, n in own)
            prior[kind] = (real + 1) / (sum(n for _, n in own) + 2)
            for k in range(len(LABELERS)):
                sums = [[0.8 * 5, 5.0], [0.2 * 5, 5.0]]  # five earlier votes at the first rates
                for row, n in own:
                    if row[k] != "-":
                        for side, weight in zip(sums, (belief[row], 1 - belief[row]), strict=True):
                            side[0] += n * weight * (row[k] == "1")
                            side[1] += n * weight
                rates[kind, k] = (sums[0][0] / sums[0][1], sums[1][0] / sums[1][1])
    return belief


def classify(counts: dict[tuple[str, ...], int], belief: dict[tuple[str, ...], float]) -> list[str]:
    """Combinations that a naive Bayes classifier, trained on the beliefs, takes for personal data."""
    features = [(row, [(k, row[3], value) for k, value in enumerate(row)]) for row in counts]
    real, other = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    sums = defaultdict(lambda: [1.0, 1.0])
    for row, own in features:
        sums[row[3]][0] += counts[row] * belief[row]
        sums[row[3]][1] += counts[row] * (1 - belief[row])
        for feature in own:
            real[feature] += counts[row] * belief[row]
            other[feature] += counts[row] * (1 - belief[row])
    accepted = []
    for row, own in features:
        n_real, n_other = sums[row[3]]
        odds = math.log(n_real / n_other) + sum(math.log(real[f] / n_real) - math.log(other[f] / n_other) for f in own)
        if odds > 0:
            accepted.append(" ".join(row))
    return sorted(accepted)


def learn(docs: DataFrame) -> list[str]:
    """Combinations of votes and looks that mark personal data, learnt from all candidates in `docs`."""
    _, extra = candidates(F.col("text"))
    seen = (id_and_text(docs).select(F.explode(F.transform(extra, votes_and_looks)).alias("seen"))
            .groupBy("seen").count().collect())  # at most 2 * 2 * 2 * 2 * 3 * 3 combinations
    counts = {tuple(r.seen.split(" ")): r["count"] for r in seen}
    return classify(counts, estimate(counts))


def personal_spans(text: Column, accepted: list[str]) -> Column:
    """Array of (start, end, kind, ...) by start, then kind as listed; places in code points, end exclusive."""
    base, extra = candidates(text)
    kept = F.filter(extra, lambda s: votes_and_looks(s).isin(accepted)) if accepted else F.array().cast(SPANS)
    order = F.array(*map(F.lit, (*KINDS, *EXTRA_KINDS)))
    keyed = F.transform(F.concat(base, kept), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["end"].alias("end"),
        s["kind"].alias("kind")))
    return F.array_sort(keyed)


def digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, text, spans) per row of `docs`.

    Null and empty texts have no spans.  Repeated rows and null ids are kept as they are.
    """
    return id_and_text(docs).withColumn("spans", personal_spans(F.col("text"), learn(docs)))


def masked(text: Column, spans: Column) -> Column:
    """`text` with "[kind]" in place of each span; overlapping spans are replaced together."""
    def cut(pieces: Column, start: Column, end: Column) -> Column:
        """The text from `start` to `end`, read from the pieces that hold it only."""
        first = F.floor(start / PIECE).cast("int")
        held = F.slice(pieces, first + 1, F.ceil(end / PIECE).cast("int") - first)
        return F.substring(F.array_join(held, ""), start - first * PIECE + 1, F.greatest(end - start, F.lit(0)))

    def replaced(pieces: Column, done: Column) -> Column:
        parts = F.transform(spans, lambda s, i: F.when(s["start"] >= F.get(done, i), F.concat(
            cut(pieces, F.get(done, i), s["start"]), F.lit("["), s["kind"], F.lit("]"))).otherwise(""))
        rest = cut(pieces, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text))
        return F.concat(F.array_join(parts, ""), rest)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    done = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) == 0, text).otherwise(let(pieces, lambda p: let(done, lambda d: replaced(p, d))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with personal data in `text` masked; other columns and null texts stay as they are."""
    accepted = learn(docs)
    spans = personal_spans(F.col("text"), accepted)
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), let(spans, lambda s: masked(F.col("text"), s))))


def query_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of the spans fixed by format, and all spans."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(digest(base).cast("binary"), 256).alias("base_sha256"),
                        digest(F.col("spans")).alias("spans"))
