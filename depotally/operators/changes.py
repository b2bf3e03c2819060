"""Change detection between daily full snapshots (type-4 dimensions).

A type-4 dimension keeps a *current* table, replaced by each day's snapshot,
and a *history* table that receives the change rows of each load:

* 'I' a key only in the new snapshot, with its new values;
* 'U' a key in both whose attributes differ (NULL equals NULL), with the new
  values, or with the old ones when history keeps values *before* a change;
* 'D' a key only in the previous snapshot, with its old values and old date.

`replay_changes` computes the change rows of every load date in one plan:
each snapshot row is paired with the same key in the previous loaded
snapshot by a full outer join on (key, load date).  There is no loop over
dates, and no key ever meets more than one row per side, so a customer with
many rows cannot skew a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "I", "U", "D"


def load_steps(dates: DataFrame, date_col: str = "cob_dt") -> DataFrame:
    """(_from, _to) pairs of consecutive load dates.

    The input is reduced to its distinct dates first, one row per business
    day, so the ordering window runs over a table of a few thousand rows at
    most whatever the size of the snapshots.
    """
    days = dates.select(F.col(date_col).alias("_from")).distinct()
    nxt = F.lead("_from").over(Window.orderBy("_from"))
    return days.select("_from", nxt.alias("_to")).where(F.col("_to").isNotNull())


def attributes_differ(attrs: list[str], new: str = "_new", old: str = "_old") -> Column:
    """True when any attribute differs, comparing NULL with NULL as equal."""
    same = [F.col(f"{new}.{a}").eqNullSafe(F.col(f"{old}.{a}")) for a in attrs]
    return ~reduce(lambda x, y: x & y, same) if same else F.lit(False)


def classify(new_side: DataFrame, old_side: DataFrame, on: list[str], attrs: list[str]) -> DataFrame:
    """Full outer join of the two sides and the change type of each key.

    Both sides carry their row as a struct (`_new` / `_old`); a missing side
    is a NULL struct.  Unchanged keys get change type NULL.
    """
    joined = new_side.join(old_side, on, "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit(INSERT))
              .when(F.col("_new").isNull(), F.lit(DELETE))
              .when(attributes_differ(attrs), F.lit(UPDATE)))
    return joined.withColumn("change_type", change)


def _history_rows(classified: DataFrame, columns: list[str], history: str,
                  load_dt: Column) -> DataFrame:
    if history not in ("after", "before"):
        raise ValueError("history must be 'after' or 'before'")
    ct = F.col("change_type")
    if history == "after":
        keep = ct.isNotNull()
        side = F.when(ct == DELETE, F.col("_old")).otherwise(F.col("_new"))
    else:
        keep = ct.isin(UPDATE, DELETE)
        side = F.col("_old")
    return (classified.where(keep)
            .select(side.alias("_row"), ct, load_dt.alias("load_dt"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in columns], "change_type", "load_dt"))


def _sides(snapshots: DataFrame, keys: list[str], date_col: str,
           dates: DataFrame | None) -> tuple[DataFrame, DataFrame, list[str]]:
    columns = snapshots.columns
    # exact repeats are dropped map-side before any shuffle
    snap = snapshots.distinct()
    row = F.struct(*[F.col(c) for c in columns])
    new_side = snap.select(*keys, F.col(date_col).alias("_at"), row.alias("_new"))
    # dates come straight from the input: a map-side distinct of one column
    steps = load_steps(dates if dates is not None else snapshots.select(date_col), date_col)
    # one row per load date: bounded by the calendar, safe to broadcast
    old_side = (snap.join(F.broadcast(steps), F.col(date_col) == F.col("_from"))
                .select(*keys, F.col("_to").alias("_at"), row.alias("_old")))
    return new_side, old_side, columns


def replay_classified(snapshots: DataFrame, keys: list[str], attrs: list[str],
                      date_col: str = "cob_dt", dates: DataFrame | None = None) -> DataFrame:
    """Every key of every load date with its change type (NULL when unchanged).

    `snapshots` holds the rows of all load dates; exact repeats count once.
    Load dates are the distinct dates of `dates` (default: of the snapshots),
    so a date on which the snapshot is empty still deletes every key.
    """
    new_side, old_side, _ = _sides(snapshots, keys, date_col, dates)
    return classify(new_side, old_side, [*keys, "_at"], attrs)


def replay_changes(snapshots: DataFrame, keys: list[str], attrs: list[str],
                   date_col: str = "cob_dt", history: str = "after",
                   dates: DataFrame | None = None) -> DataFrame:
    """History rows of replaying the daily load over every date, oldest first.

    Starts from an empty current table.  Output: the snapshot's columns plus
    change_type and load_dt.
    """
    new_side, old_side, columns = _sides(snapshots, keys, date_col, dates)
    classified = classify(new_side, old_side, [*keys, "_at"], attrs)
    return _history_rows(classified, columns, history, F.col("_at"))


def change_counts(snapshots: DataFrame, keys: list[str], attrs: list[str],
                  date_col: str = "cob_dt", dates: DataFrame | None = None) -> DataFrame:
    """Inserted, updated, deleted and unchanged keys per load date."""
    c = F.col("change_type")
    return (replay_classified(snapshots, keys, attrs, date_col, dates)
            .groupBy(F.col("_at").alias("load_dt"))
            .agg(F.count(F.when(c == INSERT, 1)).alias("inserted"),
                 F.count(F.when(c == UPDATE, 1)).alias("updated"),
                 F.count(F.when(c == DELETE, 1)).alias("deleted"),
                 F.count(F.when(c.isNull(), 1)).alias("unchanged")))


def snapshot_diff(current: DataFrame, snapshot: DataFrame, keys: list[str], attrs: list[str],
                  load_dt: str, history: str = "after") -> DataFrame:
    """History rows of loading one snapshot on top of the current table."""
    columns = snapshot.columns
    row_new = F.struct(*[F.col(c) for c in columns])
    row_old = F.struct(*[F.col(c) for c in current.columns])
    new_side = snapshot.distinct().select(*keys, row_new.alias("_new"))
    old_side = current.select(*keys, row_old.alias("_old"))
    classified = classify(new_side, old_side, keys, attrs)
    return _history_rows(classified, columns, history, F.lit(load_dt).cast("date"))


def state_as_of(history: DataFrame, keys: list[str], day: str | None = None) -> DataFrame:
    """The dimension as it stood after loading `day`, from history rows alone.

    For each key the history row with the latest load date not after `day`
    wins; the key exists when that row is an insert or an update.  Needs
    history kept with values after each change.  The latest row is chosen by
    a `max_by` aggregate, which combines map-side, so a key with a long
    history never gathers its rows in one place.
    """
    rows = history if day is None else history.where(F.col("load_dt") <= F.lit(day).cast("date"))
    value_cols = [c for c in history.columns if c not in keys and c != "load_dt"]
    latest = (rows.groupBy(*keys)
              .agg(F.max_by(F.struct(*value_cols), F.col("load_dt")).alias("_last")))
    return (latest.where(F.col("_last.change_type").isin(INSERT, UPDATE))
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in value_cols if c != "change_type"]))


def merge_changes(current: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Apply one date's change rows to the current table.

    Inserts and updates replace the row of their key, deletes remove it.
    """
    columns = current.columns
    untouched = current.join(changes.select(*keys).distinct(), keys, "left_anti")
    upserts = changes.where(F.col("change_type").isin(INSERT, UPDATE)).select(*columns)
    return untouched.unionByName(upserts)


# -- the three set operations the fused diff replaces -----------------------------------

def deleted_rows(prev: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `prev` whose key is absent from `new`, with their old values."""
    return prev.join(new.select(*keys).distinct(), keys, "left_anti")


def unchanged_rows(prev: DataFrame, new: DataFrame, date_col: str = "cob_dt") -> DataFrame:
    """Rows present in both snapshots, compared without the date; NULL matches NULL."""
    return new.drop(date_col).intersect(prev.drop(date_col))


def upserted_rows(prev: DataFrame, new: DataFrame, keys: list[str], date_col: str = "cob_dt") -> DataFrame:
    """Rows of `new` whose key is not unchanged: new keys and changed ones, with new values."""
    return new.join(unchanged_rows(prev, new, date_col).select(*keys), keys, "left_anti")
