"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Rows are searched through a tree of split points.  Every node sends a vector to the nearest of its split
points, so its subtrees lie between hyperplanes, and knows for each split point how near and how far the
vectors of each subtree are.  What an anchor looks for lies in a ring around it.  A subtree is passed over if,
seen from any split point, its range doesn't meet the ring.  Leaves are searched exactly, so the result is too.

The tree is drawn from a bounded sample; its ranges cover all rows.  Leaves are the units of work: one with
many rows or many anchors is dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotally.session import new_run_dir

SCALE = 256  # components are rounded down to whole multiples of 1 / SCALE
# Larger components, after scaling, aren't used: their products might not be exact.
LARGEST_COMPONENT = 1 << 20
SAMPLE_ROWS = 4096
SPLITS = 8
DEPTH = 2
LEAF_SAMPLE = 64  # a node with fewer rows of the sample isn't split
# Rows and anchors of a leaf that meet in one task.
ROWS_TOGETHER = 50_000
ANCHORS_TOGETHER = 4096
SCORES_AT_ONCE = 1 << 22

POSITIVES, NEGATIVES = 5, 3
LEAST_PERCENT, MOST_PERCENT = 50, 95  # of the positive's score
NO_BOUND = 1 << 60

WANTED = "array<struct<key: long, low: long, high: long>>"


@dataclass
class Node:
    """Split points with their subtrees: further nodes, or numbers of leaves.

    `near` and `far` hold the distances from split point i to the vectors of subtree j, `shortest` and
    `longest` the lengths of those vectors.
    """

    points: np.ndarray
    children: list[Node | int]
    number: int = 0
    near: np.ndarray = field(init=False)
    far: np.ndarray = field(init=False)
    shortest: np.ndarray = field(init=False)
    longest: np.ndarray = field(init=False)

    def __post_init__(self):
        k = len(self.points)
        self.near, self.far = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        self.shortest, self.longest = np.full(k, np.inf), np.full(k, -np.inf)

    def nodes(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            if isinstance(child, Node):
                yield from child.nodes()


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0))


def split_points(sample: np.ndarray) -> np.ndarray:
    """Up to SPLITS distinct rows, each the farthest from those before."""
    chosen = [0]
    away = distances(sample, sample[:1])[:, 0]
    while len(chosen) < SPLITS and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def grow(sample: np.ndarray) -> tuple[Node, int]:
    """The tree over `sample`, and its number of leaves."""
    leaves = nodes = 0

    def node(rows: np.ndarray, depth: int) -> Node | int:
        nonlocal leaves, nodes
        if depth == DEPTH or (depth and len(rows) < LEAF_SAMPLE):
            leaves += 1
            return leaves - 1
        nodes, number = nodes + 1, nodes
        points = split_points(rows)
        nearest = distances(rows, points).argmin(1)
        return Node(points, [node(rows[nearest == k], depth + 1) for k in range(len(points))], number)

    return node(sample, 0), leaves


def routes(tree: Node, vectors: np.ndarray) -> Iterator[tuple[Node, np.ndarray, np.ndarray, np.ndarray]]:
    """Per node that some of `vectors` reach: the node, their places, their split points and distances to all of them."""
    def down(node: Node, places: np.ndarray) -> Iterator:
        away = distances(vectors[places], node.points)
        nearest = away.argmin(1)
        yield node, places, nearest, away
        for k in np.unique(nearest):
            if isinstance(node.children[k], Node):
                yield from down(node.children[k], places[nearest == k])

    return down(tree, np.arange(len(vectors)))


def leaves_of(tree: Node, vectors: np.ndarray) -> np.ndarray:
    found = np.zeros(len(vectors), np.int32)
    for node, places, nearest, _ in routes(tree, vectors):
        leaf = np.array([-1 if isinstance(c, Node) else c for c in node.children])[nearest]
        found[places[leaf >= 0]] = leaf[leaf >= 0]
    return found


def leaves_to_search(tree: Node, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, places of the anchors) that may have a row scoring between an anchor's `low` and `high`."""
    def down(node: Node, places: np.ndarray) -> Iterator:
        own = anchors[places]
        squares = (own ** 2).sum(1)[:, None]
        # By a vector's length, its score says how far it is from the anchor: the ring, per subtree.
        outer = np.sqrt(np.maximum(squares + node.longest ** 2 - 2.0 * low[places, None], 0)) + 1e-3
        inner = np.sqrt(np.maximum(squares + node.shortest ** 2 - 2.0 * high[places, None], 0)) - 1e-3
        away = distances(own, node.points)[:, :, None]  # anchor, split point, subtree
        outer, inner = outer[:, None, :], inner[:, None, :]
        closest = np.maximum(np.maximum(away - outer, inner - away), 0)
        meets = ((closest <= node.far + 1e-3) & (away + outer >= node.near - 1e-3)).all(1)
        for k, child in enumerate(node.children):
            chosen = places[meets[:, k]]
            if len(chosen) and np.isfinite(node.longest[k]):
                if isinstance(child, Node):
                    yield from down(child, chosen)
                else:
                    yield child, chosen

    return down(tree, np.arange(len(anchors)))


def matrix(vectors, size: int) -> np.ndarray:
    """Packed vectors as rows; those with fewer than `size` components end in zeros."""
    return np.frombuffer(b"".join(v.ljust(4 * size, b"\0") for v in vectors), "<i4").reshape(len(vectors), size).astype(float)


def scored(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Exact inner products with all `rows`, one anchor after another."""
    lengths = [np.sqrt((x ** 2).sum(1).max(initial=0)) for x in (anchors, rows)]
    kind = np.float32 if lengths[0] * lengths[1] < 1 << 24 else np.float64  # whole numbers up to there are exact
    anchors, columns = anchors.astype(kind), rows.astype(kind).T
    step = max(1, SCORES_AT_ONCE // max(1, len(rows)))
    for first in range(0, len(anchors), step):
        yield from (anchors[first:first + step] @ columns).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, low: int, high: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the first `count` rows scoring from `low` to `high`: higher scores first, then smaller ids."""
    fit = np.flatnonzero((scores >= low) & (scores <= high))
    if len(fit) > count:
        own = scores[fit]
        fit = fit[own >= np.partition(own, -count)[-count]]
    fit = fit[np.lexsort((ids[fit], -scores[fit]))][:count]
    return ids[fit], scores[fit]


def usable_rows(table: DataFrame, row_id: str, vector: str, label: str) -> DataFrame:
    """(id, label, vector) of the rows that take part, `vector` as whole numbers.

    Left out: a null id, label or vector, and a null, non-finite or too large component.  Of rows with the
    same id, the one with the smallest label and vector counts.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE))
    fine = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double") * SCALE) < LARGEST_COMPONENT))
    return (table.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(fine, F.lit(False)))
            .groupBy(F.col(row_id).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label).alias("label"), whole.cast("array<int>").alias("vector"))).alias("_row"))
            .select("id", "_row.label", "_row.vector"))


class VectorIndex:
    """All rows of a table by leaf of the tree, stored in the shared folder."""

    def __init__(self, rows: DataFrame):
        """`rows` as from `usable_rows`."""
        self.spark = rows.sparkSession
        self.folder = new_run_dir(self.spark, "vector_index")
        packed = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary())])

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = [np.asarray(v, "<i4").tobytes() for v in batch["vector"].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["label"].cast(pa.int64()), pa.array(vectors, pa.binary())],
                                                 schema=packed)

        rows.mapInArrow(pack, "id long, label long, vector binary").write.parquet(f"{self.folder}/rows")
        plain = self.spark.read.parquet(f"{self.folder}/rows")
        self.size = (plain.agg(F.max(F.length("vector"))).first()[0] or 0) // 4
        drawn = plain.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
        self.sample = (np.array([r.id for r in drawn], np.int64), np.array([r.label for r in drawn], np.int64),
                       matrix([r.vector for r in drawn], self.size))
        self.tree, self.leaves = grow(self.sample[2]) if drawn else (None, 0)
        self.rows = self._routed(plain)
        if self.tree:
            self._measure()

    def _routed(self, plain: DataFrame) -> DataFrame:
        tree, size = self.spark.sparkContext.broadcast(self.tree), self.size

        def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    yield frame.assign(leaf=leaves_of(tree.value, matrix(frame["vector"], size)))

        plain.mapInPandas(route, "id long, label long, vector binary, leaf int").write.parquet(f"{self.folder}/leaves")
        return self.spark.read.parquet(f"{self.folder}/leaves")

    def _measure(self) -> None:
        """Fill in the tree's ranges from all rows: a few numbers per node and task."""
        tree, size = self.spark.sparkContext.broadcast(self.tree), self.size

        def ranges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                vectors = matrix(frame["vector"], size)
                lengths = np.sqrt((vectors ** 2).sum(1))
                for node, places, nearest, away in routes(tree.value, vectors) if len(frame) else ():
                    for k in np.unique(nearest):
                        own = np.column_stack([away[nearest == k], lengths[places[nearest == k]]])
                        yield pd.DataFrame({"node": node.number, "subtree": k, "split": range(own.shape[1]),
                                            "low": own.min(0), "high": own.max(0)})

        found = (self.rows.select("vector").mapInPandas(ranges, "node int, subtree int, split int, low double, high double")
                 .groupBy("node", "subtree", "split").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect())
        nodes = {n.number: n for n in self.tree.nodes()}
        for r in found:
            node = nodes[r.node]
            if r.split == len(node.points):
                node.shortest[r.subtree], node.longest[r.subtree] = r.low, r.high
            else:
                node.near[r.split, r.subtree], node.far[r.split, r.subtree] = r.low, r.high

    def search(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """(anchor_id, key, id, score, place): the first `count` rows for each of an anchor's wishes.

        `anchors` has id, label, vector and `wanted`, an array of (key, low, high): rows of the same or of
        another label, other than the anchor, whose score lies between both.
        """
        if not self.tree:
            return self.spark.createDataFrame([], "anchor_id long, key long, id long, score long, place int")
        folder = new_run_dir(self.spark, "vector_search")
        index, size = self.spark.sparkContext.broadcast((self.tree, self.sample)), self.size

        def eligible(labels: np.ndarray, ids: np.ndarray, label: int, own_id: int) -> np.ndarray:
            return ((labels == label) == same_label) & (ids != own_id)

        def plan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            tree, (ids, labels, sample) = index.value
            for frame in frames:
                if not len(frame):
                    continue
                vectors = matrix(frame["vector"], size)
                wanted = []
                for own_id, label, wishes, scores in zip(frame["id"], frame["label"], frame["wanted"], scored(vectors, sample), strict=True):
                    known = scores[eligible(labels, ids, label, own_id)]
                    # Rows of the sample count as found: nothing that scores less than `count` of them is needed.
                    tighter = []
                    for w in wishes:
                        fit = known[(known >= w["low"]) & (known <= w["high"])]
                        low = int(np.partition(fit, -count)[-count]) if len(fit) >= count else w["low"]
                        tighter.append({"key": w["key"], "low": low, "high": w["high"]})
                    wanted.append(tighter)
                frame = frame.assign(wanted=wanted)
                low = np.array([min(w["low"] for w in ws) for ws in wanted], float)
                high = np.array([max(w["high"] for w in ws) for ws in wanted], float)
                for leaf, places in leaves_to_search(tree, vectors, low, high):
                    yield frame.iloc[places].assign(leaf=leaf)

        (anchors.where(F.size("wanted") > 0).select("id", "label", "vector", "wanted")
         .mapInPandas(plan, f"id long, label long, vector binary, wanted {WANTED}, leaf int").write.parquet(folder))
        planned = self.spark.read.parquet(folder)

        rows_parts = self._parts(self.rows, ROWS_TOGETHER)
        anchor_parts = self._parts(planned, ANCHORS_TOGETHER)

        def dealt(frame: DataFrame, own: Column, others: Column) -> DataFrame:
            """Each row goes to one part of its own kind, and there to every part of the others."""
            return frame.withColumn("own_part", F.pmod(F.xxhash64("id"), own).cast("int")).withColumn(
                "other_part", F.explode(F.sequence(F.lit(0), others - 1)))

        def meet(own: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(own) and len(rows):
                ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
                for own_id, label, wishes, scores in zip(own["id"], own["label"], own["wanted"], scored(
                        matrix(own["vector"], size), matrix(rows["vector"], size)), strict=True):
                    fit = eligible(labels, ids, label, own_id)
                    scores, known = scores[fit], ids[fit]
                    for w in wishes:
                        found += [(own_id, w["key"], i, s) for i, s in zip(
                            *best(scores, known, w["low"], w["high"], count), strict=True)]
            return pd.DataFrame(found, columns=["anchor_id", "key", "id", "score"])

        left = dealt(planned, anchor_parts, rows_parts).groupBy("leaf", "own_part", "other_part")
        right = dealt(self.rows, rows_parts, anchor_parts).groupBy("leaf", "other_part", "own_part")
        found = left.cogroup(right).applyInPandas(meet, "anchor_id long, key long, id long, score long")
        place = F.row_number().over(Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id"))
        return found.withColumn("place", place).where(F.col("place") <= count)

    def _parts(self, frame: DataFrame, together: int) -> Column:
        """In how many parts the rows of a leaf are dealt; one number per leaf of the tree."""
        counts = {r["leaf"]: -(-r["count"] // together) for r in frame.groupBy("leaf").count().collect()}
        return F.element_at(F.array(*[F.lit(counts.get(leaf, 1)) for leaf in range(self.leaves)]), F.col("leaf") + 1)


def percent_of(value: Column, percent: int) -> Column:
    """`percent` of a whole number, rounded down."""
    return ((value * percent - F.pmod(value * percent, F.lit(100))) / 100).cast("long")


def mine_hard_negatives(table: DataFrame, is_anchor: Column, row_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """For each anchor and each of its positives, the negatives that score best below the positive.

    A score is the whole-number inner product with the anchor; higher ones come first, ties by smaller id.
    Positives are the first rows of the anchor's label, negatives the first of other labels that have from
    `least_percent` to `most_percent` of the positive's score.  `is_anchor` is a condition on the column
    `id`.  Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    See `usable_rows` for rows that take no part and for repeated ids; other columns are ignored.  A shorter
    vector counts as ending in zeros.  An empty table, or one without such pairs, gives no rows.
    """
    index = VectorIndex(usable_rows(table, row_id, vector, label))
    anchors = index.rows.where(is_anchor).select("id", "label", "vector")
    anything = F.array(F.struct(F.lit(0).alias("key"), F.lit(-NO_BOUND).alias("low"), F.lit(NO_BOUND).alias("high")))
    near = (index.search(anchors.withColumn("wanted", anything.cast(WANTED)), positives, same_label=True)
            .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    folder = new_run_dir(index.spark, "positives")
    near.write.parquet(folder)
    near = index.spark.read.parquet(folder)
    score = F.col("positive_score")
    wish = F.struct(F.col("positive_id").alias("key"), (-percent_of(-score, least_percent)).alias("low"),
                    percent_of(score, most_percent).alias("high"))
    wanted = near.where(score >= 0).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(wish).alias("wanted"))
    found = index.search(anchors.join(wanted, "id"), negatives, same_label=False)
    return (found.select("anchor_id", F.col("key").alias("positive_id"), F.col("place").alias("rank"),
                         F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(near, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
