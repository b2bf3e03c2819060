"""Conversations as training text, in windows of limited length.

Turns are never cut.  Running sums of the turns' tokens choose how many new turns a window takes.  Before
them it repeats the conversation's opening system turn and a limited stretch of the turns just before.
Every answer of the assistant is a target in exactly one window; where it's repeated, it's only context.

A turn is written as `<turn>role`, a line break, its text and `</turn>`.  Where a text holds one of these
marks itself, a backslash is put behind its `<` (one more, if there are some), which can be undone exactly.

All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotally.llm.expressions import indexes, let

SYSTEM, ASSISTANT = "system", "assistant"
OPEN, CLOSE = "<turn>", "</turn>\n"
# Characters that would end a role's line or start a mark, and what stands for them there.
ROLE_CODES = [("%", "%25"), ("\n", "%0A"), ("<", "%3C")]
# What counts as a token: runs of letters and digits, and every other character but white space.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256
# A long conversation is worked on in sections of this many turn numbers, each in one row of one task.  A
# section takes over the last turns of the one before as history.
SECTION_TURNS = 512
CARRIED_TURNS = 8

# Why a row is in a section: as the system turn of an earlier one, as history, or to be learnt.
RETAINED, CARRIED, OWN = 0, 1, 2


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn>)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn>)", "<$1")


def role_line(role: Column) -> Column:
    for character, code in ROLE_CODES:
        role = F.replace(role, F.lit(character), F.lit(code))
    return F.concat(F.lit(OPEN), role, F.lit("\n"))


def role_of(line: Column) -> Column:
    for character, code in reversed(ROLE_CODES):
        line = F.replace(line, F.lit(code), F.lit(character))
    return line


def in_sections(turns: DataFrame) -> DataFrame:
    """(conv_id, section, turn), the latter with all that a section's rows need for `chat_windows`.

    `turns` has conv_id, turn, role and text.  Null roles and texts are empty ones, a null turn is
    number -1 and a null conv_id is an id like others.  Rows with the same turn number are ordered by
    role and text; repeated rows all count.
    """
    rows = turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("number"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    section = F.floor(F.col("number") / SECTION_TURNS)
    # Only conversations that go beyond one section have a later one to retain their system turn in.
    long = (rows.groupBy("conv_id").agg(F.min("number").alias("first"), F.max("number").alias("last"))
            .where(F.floor(F.col("first") / SECTION_TURNS) < F.floor(F.col("last") / SECTION_TURNS))
            .select(F.col("conv_id").alias("long_id"), "first"))
    later = (rows.select("conv_id", section.alias("section")).distinct()
             .join(long, F.col("conv_id").eqNullSafe(F.col("long_id")))
             .where(F.col("section") > F.floor(F.col("first") / SECTION_TURNS)).drop("conv_id"))
    retained = (rows.where(F.col("role") == SYSTEM)
                .join(later, F.col("conv_id").eqNullSafe(F.col("long_id")) & (F.col("number") == F.col("first")))
                .select("conv_id", "section", F.lit(RETAINED).alias("kind"), "number", "role", "text"))
    places = F.when(F.pmod("number", F.lit(SECTION_TURNS)) >= SECTION_TURNS - CARRIED_TURNS, F.array(
        F.struct(section.alias("section"), F.lit(OWN).alias("kind")),
        F.struct((section + 1).alias("section"), F.lit(CARRIED).alias("kind")))).otherwise(F.array(
            F.struct(section.alias("section"), F.lit(OWN).alias("kind"))))
    placed = rows.select("conv_id", "number", "role", "text", F.inline(places))
    return placed.unionByName(retained).select("conv_id", "section", F.struct("kind", "number", "role", "text").alias("turn"))


def running_sums(values: Column) -> Column:
    """0, then the sum of the first value, of the first two, and so on."""
    return F.aggregate(values, F.array(F.lit(0)), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))


def first_turns(sums: Column, own: Column, room: Column) -> Column:
    """Places of the turns that open a window: the first own one, then each that the `room` can't take any more."""
    def step(state: Column, k: Column) -> Column:
        # the window's new turns would then reach from its first one to this one
        full = F.get(sums, k + 1) - F.get(sums, F.element_at(state, -1)) > room
        return F.when(full, F.array_append(state, k)).otherwise(state)

    return F.aggregate(F.filter(indexes(F.size(sums) - 1), lambda k: k > own), F.array(own), step)


def chat_windows(sections: DataFrame, tokens: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of at most `tokens` tokens over the rows of `in_sections`.

    Returns (conv_id, section, window, text, new_from, loss) per window.  Characters of `text` before
    `new_from` repeat earlier turns, `history` tokens of them at most beside the system turn; `loss` lists
    (start, length) of the texts to learn, in characters.  A turn longer than a window has one to itself,
    uncut.  An empty table gives no rows.
    """
    turns = (sections.groupBy("conv_id", "section").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .withColumn("own", F.size(F.filter("turns", lambda t: t.kind != OWN)))
             .where(F.col("own") < F.size("turns")))
    first = F.get("turns", F.lit(0))
    written = turns.select(
        "conv_id", "section", "own",
        F.when(first.kind == RETAINED, F.size(F.filter("turns", lambda t: t.kind == RETAINED)))
        .otherwise((first.role == SYSTEM).cast("int")).alias("head"),
        F.transform("turns", lambda t: let(role_line(t.role), lambda line: F.struct(
            F.concat(line, escaped(t.text), F.lit(CLOSE)).alias("text"), F.length(line).alias("before"),
            (t.role == ASSISTANT).alias("target")))).alias("turns"))
    summed = written.select(
        "*", running_sums(F.transform("turns", lambda t: F.regexp_count(t.text, F.lit(TOKEN)))).alias("tokens"),
        running_sums(F.transform("turns", lambda t: F.length(t.text))).alias("chars"))
    room = F.lit(tokens - history) - F.get("tokens", F.col("head"))
    cut = summed.withColumn("firsts", first_turns(F.col("tokens"), F.col("own"), room))

    def window(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("firsts", k + 1), F.size("turns"))
        # The earliest turn that is at most `history` tokens away; the system turn is repeated on its own.
        past = F.size(F.filter("tokens", lambda t: t < F.get("tokens", start) - history))
        back = F.least(start, F.greatest(past, F.col("head")))
        lead = F.when(start >= F.col("head"), F.col("head")).otherwise(0)
        new_from = F.get("chars", lead) + F.get("chars", start) - F.get("chars", back)
        text = F.array_join(F.transform(F.concat(F.slice("turns", F.lit(1), lead), F.slice("turns", back + 1, end - back)),
                                        lambda t: t.text), "")
        targets = F.filter(F.sequence(start, end - 1), lambda i: F.get("turns", i).target)
        loss = F.transform(targets, lambda i: F.struct(
            (new_from + F.get("chars", i) - F.get("chars", start) + F.get("turns", i).before).alias("start"),
            (F.length(F.get("turns", i).text) - F.get("turns", i).before - len(CLOSE)).alias("length")))
        return F.struct(k.alias("window"), text.alias("text"), new_from.alias("new_from"), loss.alias("loss"))

    return cut.select("conv_id", "section", F.inline(F.transform("firsts", window)))


def format_conversations(turns: DataFrame, tokens: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """`turns` (conv_id, turn, role, text) as windows; see `in_sections` for odd rows, `chat_windows` for the result."""
    return chat_windows(in_sections(turns), tokens, history)


def new_turns(window_text: Column, new_from: Column) -> Column:
    """Array of (role, text) of the turns that a window doesn't repeat, read from its text."""
    pieces = F.split(F.substring(window_text, new_from + 1, F.length(window_text)), OPEN)

    def turn(piece: Column) -> Column:
        return let(F.substring_index(piece, "\n", 1), lambda line: F.struct(
            role_of(line).alias("role"),
            unescaped(F.substring(piece, F.length(line) + 2, F.length(piece) - F.length(line) - 1 - len(CLOSE))).alias("text")))

    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What windows hold of each conversation, to compare with its source.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): digests of the
    turns, each as role and text with a line break after either, and of the texts to learn.  A digest needs
    a conversation's whole text in one row.
    """
    turns = new_turns(F.col("text"), F.col("new_from"))
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s.start + 1, s.length))), "")
    read = windows.withColumn("turns", turns).select(
        "conv_id", F.size("turns").alias("n"), F.length("text").alias("chars"),
        F.struct("section", "window", plain.alias("turns"), loss.alias("loss")).alias("part"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list("part")).alias("parts"))
    joined = whole.select("*", F.array_join(F.col("parts.turns"), "").alias("turns"),
                          F.array_join(F.col("parts.loss"), "").alias("loss"))
    return joined.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
                         F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                         "formatted_chars")
