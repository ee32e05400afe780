"""Hard negatives: rows of other labels that score almost as high with an anchor as a positive does.

Scores are inner products of whole-number vectors, so they are exact. Candidates are
dealt to blocks, and every block becomes a cover tree. An added dimension gives all
candidates the same length; an inner product then follows from a distance, and a
node's centre and covering radius bound the scores of everything below it.

Anchors visit the trees in groups. Each follows its best node first and skips nodes
whose bounds lie outside its window, or below the rows that it has already found.
Members of leaves are scored exactly. Where vectors lie so evenly that a level would
have nearly a node for each of them, the set stays one leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import store
from .whitening import matrix_of

#: Candidates of a tree, and anchors that visit it together.
BLOCK_ROWS = 4096
GROUP_ROWS = 512
#: Sets up to this size are leaves, as are those with more children than a quarter of their members.
LEAF_ROWS, SPREAD = 64, 4
#: Squared lengths up to which scores, and scores with a place in a block, are exact.
LONGEST = 2**50
#: Room for rounding in distances, as a share of squared lengths.
SLACK = 1e-6
NONE = -(2**63)

TREE = ["ids", "labels", "vectors", "centres", "radii", "begins", "ends", "firsts", "lasts"]


@dataclass
class CoverTree:
    """Candidates in leaf order and the nodes over them; node 0 is the root."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray  # row of each node's centre
    radii: np.ndarray  # largest distance from the centre to a row of the node
    begins: np.ndarray  # rows of the node: begins to ends
    ends: np.ndarray
    firsts: np.ndarray  # children: firsts to lasts, none for a leaf
    lasts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, longest: float) -> CoverTree:
        """The tree over all rows; ``longest`` is the largest squared length in the whole table."""
        ids_order = np.argsort(ids, kind="stable")
        ids, labels, vectors = ids[ids_order], labels[ids_order], vectors[ids_order]
        points = raised(vectors, longest)
        order = np.arange(len(ids))
        away = distances(points, points[0], longest)
        nodes = [[0, away.max(initial=0), 0, len(ids), 0, 0]]
        at = 0
        while at < len(nodes):
            centre, radius, begin, end = nodes[at][:4]
            rows = order[begin:end]
            parts = net(points, rows, centre, radius / 2, longest) if len(rows) > LEAF_ROWS and radius > 0 else None
            if parts:
                nodes[at][4:] = len(nodes), len(nodes) + len(parts)
                for middle, members, reach in parts:
                    order[begin : begin + len(members)] = np.sort(members)
                    nodes.append([middle, reach, begin, begin + len(members), 0, 0])
                    begin += len(members)
            at += 1
        centres, radii, begins, ends, firsts, lasts = (np.array(x) for x in zip(*nodes))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return cls(ids[order], labels[order], vectors[order], place[centres], radii.astype(float), begins, ends, firsts, lasts)

    def row(self) -> dict[str, bytes]:
        return {name: getattr(self, name).astype("<f8" if name == "radii" else "<i8").tobytes() for name in TREE}

    @classmethod
    def of(cls, row: dict[str, bytes]) -> CoverTree:
        held = [np.frombuffer(row[name], "<f8" if name == "radii" else "<i8") for name in TREE]
        held[2] = held[2].reshape(len(held[0]), -1)
        return cls(*held)


def raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with one more entry that makes all squared lengths ``longest``."""
    v = vectors.astype(float)
    return np.column_stack([v, np.sqrt(np.maximum(longest - np.square(v).sum(axis=1), 0))])


def distances(points: np.ndarray, centre: np.ndarray, longest: float) -> np.ndarray:
    """Distances of raised points, whose squared lengths are all ``longest``."""
    return np.sqrt(np.maximum(2 * (longest - points @ centre), 0))


def net(points: np.ndarray, rows: np.ndarray, centre: int, reach: float, longest: float) -> list[tuple[int, np.ndarray, float]] | None:
    """Centres more than ``reach`` apart, with the rows that each covers and their largest distance; None if there are too many.

    The node's own centre is the first, so centres of a level stay centres below it.
    """
    parts, left, held = [], rows, points[rows]
    while len(left):
        if len(parts) * SPREAD > len(rows):
            return None
        away = distances(held, points[centre], longest)
        near = away <= reach
        near[left == centre] = True
        parts.append((centre, left[near], float(away[near].max())))
        left, held = left[~near], held[~near]
        centre = left[0] if len(left) else -1
    return parts


@dataclass
class Search:
    """Anchors with a window of scores each, and the best rows found so far."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool  # rows of the anchor's own label, itself excluded, or rows of other labels
    wanted: int

    def run(self, tree: CoverTree, longest: float) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of each anchor's best rows of the tree, best first; NONE fills up the scores."""
        self.scores = np.full((len(self.ids), self.wanted), NONE, np.int64)
        self.found = np.zeros_like(self.scores)
        self.lengths = np.square(self.vectors.astype(float)).sum(axis=1)
        open_nodes = np.full((len(self.ids), len(tree.radii)), -np.inf)
        everyone = np.arange(len(self.ids))
        self.open(tree, longest, everyone, 0, 1, open_nodes)
        while True:
            best = open_nodes.argmax(axis=1)
            bound = open_nodes[everyone, best]
            going = np.flatnonzero((bound > -np.inf) & (bound >= self.scores[:, -1]))
            if not len(going):
                return self.scores, self.found
            going = going[np.argsort(best[going], kind="stable")]
            nodes, starts = np.unique(best[going], return_index=True)
            for node, some in zip(nodes.tolist(), np.split(going, starts[1:])):
                open_nodes[some, node] = -np.inf
                if tree.lasts[node]:
                    self.open(tree, longest, some, tree.firsts[node], tree.lasts[node], open_nodes)
                else:
                    self.verify(tree, some, tree.begins[node], tree.ends[node])

    def open(self, tree: CoverTree, longest: float, some: np.ndarray, first: int, last: int, open_nodes: np.ndarray) -> None:
        """Note the highest possible score under the nodes ``first`` to ``last`` for the anchors whose window they reach."""
        scores = self.vectors[some].astype(float) @ tree.vectors[tree.centres[first:last]].T.astype(float)
        both = self.lengths[some, None] + longest
        away, radii = np.sqrt(np.maximum(both - 2 * scores, 0)), tree.radii[first:last]
        room = SLACK * both + 0.5
        highest = (both - np.square(np.maximum(away - radii, 0))) / 2 + room
        lowest = (both - np.square(away + radii)) / 2 - room
        open_nodes[some, first:last] = np.where((highest >= self.low[some, None]) & (lowest <= self.high[some, None]), highest, -np.inf)

    def verify(self, tree: CoverTree, some: np.ndarray, begin: int, end: int) -> None:
        """Score the rows of a leaf exactly and keep the best; equal scores rank by id."""
        rows, ids, labels = tree.vectors[begin:end].astype(float), tree.ids[begin:end], tree.labels[begin:end]
        size = end - begin
        for part in np.split(some, range(128, len(some), 128)):
            anchors, back = np.unique(self.ids[part], return_index=True)[1], np.unique(self.ids[part], return_inverse=True)[1]
            scores = np.rint(self.vectors[part[anchors]].astype(float) @ rows.T).astype(np.int64)[back]
            fits = (scores >= self.low[part, None]) & (scores <= self.high[part, None])
            alike = labels == self.labels[part, None]
            fits &= alike & (ids != self.ids[part, None]) if self.same else ~alike
            # Rows lie in the order of their ids, so a later place is a worse one.
            keys = np.where(fits, scores * size + np.arange(size - 1, -1, -1), NONE)
            if size > self.wanted:
                keys = np.partition(keys, size - self.wanted, axis=1)[:, size - self.wanted :]
            new = np.where(keys == NONE, NONE, keys // size)
            new_ids = ids[np.where(keys == NONE, 0, size - 1 - keys % size)]
            scores, found = np.hstack([self.scores[part], new]), np.hstack([self.found[part], new_ids])
            order = np.lexsort((found, -np.maximum(scores, NONE + 1)))[:, : self.wanted]
            self.scores[part], self.found[part] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt by block over all shuffle partitions: few bytes, but much work each."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block")


def plant(rows: DataFrame, longest: float, blocks: int) -> DataFrame:
    """A row (block, arrays of its cover tree) for every block of the candidates (id, label, x)."""

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, labels = (table[name].to_numpy().astype(np.int64) for name in ("id", "label"))
        tree = CoverTree.build(ids, labels, matrix_of(table["x"].combine_chunks()), longest)
        return pa.Table.from_pylist([{"block": table["block"][0].as_py(), **tree.row()}], pa.schema([("block", pa.int64()), *((name, pa.binary()) for name in TREE)]))

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return spread(dealt).groupBy("block").applyInArrow(build, "block long, " + ", ".join(f"{name} binary" for name in TREE))


def visit(trees: DataFrame, blocks: int, anchors: DataFrame, groups: int, longest: float, same: bool, wanted: int) -> DataFrame:
    """The best ``wanted`` rows of every tree for each of the ``anchors`` (id, label, x, positive_id, low, high, positive_score).

    Groups of anchors meet all trees: a stated set of queries against the whole table.
    """
    packed = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    invited = packed.select("anchors", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    meeting = spread(invited).join(spread(trees), "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                held = batch["anchors"][i].values
                tree = CoverTree.of({name: batch[name][i].as_py() for name in TREE})
                one = {name: held.field(name) for name in ("id", "label", "positive_id", "positive_score", "low", "high")}
                a = {name: x.to_numpy(zero_copy_only=False) for name, x in one.items()}
                task = Search(a["id"], a["label"], matrix_of(held.field("x")), a["low"], a["high"], same, wanted)
                scores, found = task.run(tree, longest)
                row, column = np.nonzero(scores != NONE)
                columns = [a["id"][row], a["positive_id"][row], a["positive_score"][row], found[row, column], scores[row, column]]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return meeting.select("anchors", *TREE).mapInArrow(search, "anchor_id long, positive_id long, positive_score long, id long, score long")


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    id_col: str = "vec_id", vector_col: str = "vector", label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Positives are the anchor's best ``positives`` other rows of its label. Its negatives are
    the best ``negatives`` rows of other labels whose score is ``low`` to ``high`` percent of
    the positive's; ``rank`` counts them from 1. Equal scores rank by id.

    ``vector_col`` holds array<long> of one length, with squared lengths below 2**50. Rows
    with a null id, vector or label take no part. Of rows that share an id, the one with the
    smallest label and vector takes part.
    """
    spark = rows.sparkSession
    row = F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    whole = F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.col(label_col).isNotNull()
    known = store(rows.where(whole).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("r")).select("id", "r.*"), "hard_negatives")
    squared = F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    n, n_anchors, longest, shortest, widest = known.agg(
        F.count("*"), F.count_if("anchor"), F.max(squared), F.min(F.size("x")), F.max(F.size("x"))).first()
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n_anchors or not widest:
        return spark.createDataFrame([], columns)
    if shortest != widest or longest >= LONGEST:
        raise ValueError(f"vectors have {shortest} to {widest} entries and squared lengths up to {longest:.3g}; one length and less than {LONGEST} are needed")
    blocks, groups = -(-n // BLOCK_ROWS), -(-n_anchors // GROUP_ROWS)
    trees = store(plant(known.select("id", "label", "x"), longest, blocks), "hard_negatives")
    anchors = known.where("anchor").select("id", "label", "x")
    anything = anchors.selectExpr("*", "0L positive_id", "0L positive_score", f"{-LONGEST}L low", f"{LONGEST}L high")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = visit(trees, blocks, anything, groups, longest, True, positives).withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    near = store(near.select(F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "hard_negatives")
    # A score s fits when low * p <= 100 * s <= high * p; a negative p leaves nothing.
    p = F.col("positive_score")
    bounds = [F.ceil(p * low / F.lit(100).cast("decimal(3,0)")).cast("long").alias("low"), F.floor(p * high / F.lit(100).cast("decimal(3,0)")).cast("long").alias("high")]
    windows = anchors.join(near.where("positive_score >= 0"), "id").select("id", "label", "x", "positive_id", "positive_score", *bounds)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    found = visit(trees, blocks, windows, groups, longest, False, negatives).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
