"""Approximate nearest neighbours by inner product in a hierarchical k-means tree.

The tree is fitted on a bounded sample, has more leaves the more vectors there are, and holds
every vector in one of them.  A query visits the leaves whose centres have the largest inner product
with it.  How many leaves that takes is calibrated on the sample for a wanted recall.  Neighbouring
leaves lie on one shelf, so that a query which visits many is not copied for each.  Vectors and the
queries that look for them meet in one shuffle by shelf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: The tree is fitted on a fifth of all vectors, but on so many at least (if there are) and at most.
FEWEST, MOST = 20_000, 100_000
#: Children of a branch, vectors that a leaf should hold at most, and vectors of the sample that it needs to be split.
CHILDREN, LEAF, SPLIT = 8, 1_000, 20
#: Queries of the sample that calibrate the visits.
TRIALS = 200
#: Queries that look for their leaves at a time, scores that are held at a time, and bytes of vectors in a shuffled row.
ROWS, SCORES, PACKED = 256, 1 << 22, 8192
#: Shelves that the leaves of a query would fill.
SHELVES = 32
#: Vectors and queries of one shelf that one task compares; larger shelves are shared out.
HELD, ASKED = 100_000, 200_000
#: Below any score of two vectors.
LOWEST = -1e300


@dataclass
class Node:
    """A branch with the centres of its children, or a leaf with a number."""

    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


def k_means(points: np.ndarray, k: int, draw: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centres of non-empty clusters and each point's cluster."""
    centres = points[draw.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        own = nearest(points, centres)
        centres = np.stack([points[own == c].mean(axis=0) for c in np.unique(own)])
    return centres, nearest(points, centres)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class VectorTree:
    """The tree, how many leaves a query visits, and how many vectors lie in each leaf.

    It is fitted on distinct vectors, so that copies don't decide how far all others have to look.
    """

    def __init__(self, sample: np.ndarray, neighbours: int, recall: float, leaf: int = SPLIT, seed: int = 5) -> None:
        self._draw, self._leaf, centres = np.random.default_rng(seed), leaf, []
        self.root = self._grow(sample, centres)
        self.centres = np.stack(centres)
        self.visits, self.trials = self._calibrate(sample, neighbours, recall)
        self.sample = sample[:: -(-len(sample) // FEWEST)]
        self.fill(np.bincount(self.leaf_of(sample), minlength=len(centres)))

    def fill(self, sizes: np.ndarray) -> None:
        """Deal leaves that hold so many vectors to shelves, in the order of the tree."""
        self.sizes = sizes
        most = min(HELD, int(sizes.sum() * self.visits / len(sizes)) // SHELVES) + 1
        self.shelves = np.unique((np.cumsum(sizes) - sizes) // most, return_inverse=True)[1]
        self.starts = np.flatnonzero(np.diff(self.shelves, prepend=-1))
        self.places = self.shelves[self.leaf_of(self.sample)]

    def _grow(self, points: np.ndarray, leaves: list[np.ndarray]) -> Node:
        if len(points) > self._leaf:
            centres, own = k_means(points, CHILDREN, self._draw)
            sizes = np.bincount(own, minlength=len(centres))
            if sizes.max() < len(points):
                return Node(centres, [self._grow(points[own == c], leaves) for c in range(len(centres))])
        leaves.append(points.mean(axis=0))
        return Node(leaf=len(leaves) - 1)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        out = np.zeros(len(points), np.int32)

        def sink(node: Node, rows: np.ndarray) -> None:
            if node.leaf >= 0:
                out[rows] = node.leaf
            elif len(rows):
                own = nearest(points[rows], node.centres)
                for c, child in enumerate(node.children):
                    sink(child, rows[own == c])

        sink(self.root, np.arange(len(points)))
        return out

    def best_leaves(self, queries: np.ndarray, vectors: int = 0) -> np.ndarray:
        """Which leaves each query visits: more than the calibrated number only until they hold ``vectors`` vectors."""
        scores = queries @ self.centres.T
        found = scores >= np.partition(scores, -self.visits, axis=1)[:, [-self.visits]]
        for k in np.flatnonzero(found @ self.sizes < vectors):
            order = np.argsort(-scores[k], kind="stable")
            found[k, order[: np.searchsorted(np.cumsum(self.sizes[order]), vectors) + 1]] = True
        return found

    def best_shelves(self, queries: np.ndarray, vectors: int = 0) -> np.ndarray:
        """Which shelves hold the leaves that each query visits."""
        return np.logical_or.reduceat(self.best_leaves(queries, vectors), self.starts, axis=1)

    def least_scores(self, queries: np.ndarray, visited: np.ndarray, neighbours: int) -> np.ndarray:
        """A score that enough vectors on each query's shelves reach, as so many of the sample there do.

        One more is asked for, as the query itself may be in the sample, and rounding is allowed for.
        """
        if len(self.sample) <= neighbours:
            return np.full(len(queries), -np.inf)
        scores = np.where(visited[:, self.places], queries @ self.sample.T, -np.inf)
        return with_slack(np.maximum(np.partition(scores, -neighbours - 1, axis=1)[:, -neighbours - 1], LOWEST))

    def _calibrate(self, sample: np.ndarray, neighbours: int, recall: float) -> tuple[int, np.ndarray]:
        """The fewest visits that find the wanted share of true neighbours within the sample, and the queries tried."""
        leaves, needed = self.leaf_of(sample), []
        rows = self._draw.choice(len(sample), min(TRIALS, len(sample)), replace=False)
        for row in rows:
            scores = sample @ sample[row]
            scores[row] = -np.inf
            rank = np.empty(len(self.centres), int)
            rank[np.argsort(-(self.centres @ sample[row]), kind="stable")] = np.arange(1, len(rank) + 1)
            needed += rank[leaves[np.argsort(-scores)[: min(neighbours, len(sample) - 1)]]].tolist()
        return int(np.quantile(needed, recall, method="higher")) if needed else len(self.centres), sample[rows]


def with_slack(scores: np.ndarray | float) -> np.ndarray | float:
    """Slightly smaller scores, so that rounding doesn't rule out a tie."""
    return scores - 1e-9 * np.abs(scores) - 1e-12


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector, spread`` (a hash of the id) of rows whose id isn't null and whose vector has no null or
    non-finite component and isn't zero."""
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & fine).withColumn("spread", F.xxhash64("id"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def first_copies(ids: pa.Array, points: np.ndarray, count: int) -> np.ndarray:
    """Rows of the ``count`` smallest ids of each distinct vector, in order."""
    raw = np.ascontiguousarray(points + 0.0)
    same = np.unique(raw.view(np.dtype((np.void, raw.strides[0]))).ravel(), return_inverse=True)[1].ravel()
    order = np.lexsort((pc.rank(ids, tiebreaker="first").to_numpy(), same))
    place = np.arange(len(order)) - np.searchsorted(same[order], same[order])
    return np.sort(order[place < count])


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", neighbours: int = 20, recall: float = 0.97
) -> DataFrame:
    """For each query the ``neighbours`` vectors with the largest inner product, nearest first.

    Returns ``query_id, rank, <id_col>, score``.  Both tables have the same columns; a query isn't
    its own neighbour.  Ties go to the smaller id.  Scores are computed in double precision.
    Rows without an id and vectors that are null, zero or hold null or non-finite components take
    no part.  All others must have one length.  ``recall`` is the share of true neighbours aimed at.
    A query gets fewer neighbours only if there are no more.

    Of equal vectors, only those with the smallest ids can be neighbours, so the others stay behind.
    """
    numbers = np.dtype("f4" if vectors.schema[vector_col].dataType.elementType == T.FloatType() else "f8")
    vectors, queries = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    id_field, count = vectors.schema["id"], vectors.count()
    result = T.StructType([T.StructField("query_id", id_field.dataType), T.StructField("id", id_field.dataType), T.StructField("score", T.DoubleType())])
    if not count:
        return vectors.sparkSession.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), F.col("id").alias(id_col), "score")
    wanted = min(MOST, max(FEWEST, count // 5))
    sample = vectors.where(F.pmod("spread", F.lit(1_000_000)) * (count / 1_000_000) < wanted).select("vector").toArrow()
    sample = _matrix((sample if len(sample) else vectors.select("vector").limit(wanted).toArrow())["vector"].combine_chunks())
    tree = VectorTree(np.unique(sample, axis=0), neighbours, recall, max(SPLIT, LEAF * len(sample) // count))
    fitted = vectors.sparkSession.sparkContext.broadcast(tree)

    def leaves_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array(fitted.value.leaf_of(_matrix(batch.column(0))))], names=["leaf"])

    sizes = np.zeros(len(tree.centres), np.int64)
    for row in vectors.select("vector").mapInArrow(leaves_of, "leaf int").groupBy("leaf").count().collect():
        sizes[row["leaf"]] = row["count"]
    tree.fill(sizes)
    crowds = tree.best_shelves(tree.trials).mean(axis=0)
    # Each shelf is a grid of cells: a vector lies in all cells of its row, a query looks in all of its column.
    heights, widths = np.add.reduceat(sizes, tree.starts) // (2 * HELD) + 1, (crowds * queries.count()).astype(np.int64) // ASKED + 1
    corners = np.cumsum(heights * widths) - heights * widths
    shared = vectors.sparkSession.sparkContext.broadcast((tree, heights, widths, corners))
    cells = T.StructType([T.StructField("cell", T.LongType()), T.StructField("asked", T.BooleanType()), T.StructField("ids", T.ArrayType(id_field.dataType)), T.StructField("packed", T.BinaryType()), T.StructField("least", T.BinaryType())])

    def into_cells(search: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """One row for each cell that some vectors lie in, or that some queries look in.

        With the queries goes the least score that their neighbours have.
        """

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (tree, heights, widths, corners), kinds = shared.value, to_arrow_schema(cells)
            for batch in (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS)) if search else batches:
                if not batch.num_rows:
                    continue
                ids, points, spread = batch.column(0), _matrix(batch.column(1)), batch.column(2).to_numpy()
                least = np.zeros(len(points))
                if search:
                    found = tree.best_shelves(points, neighbours + 1)
                    least = tree.least_scores(points, found, neighbours)
                    rows, shelves = np.nonzero(found)
                else:
                    rows = first_copies(ids, points, neighbours + 1)
                    shelves = tree.shelves[tree.leaf_of(points[rows])]
                times = (heights if search else widths)[shelves]
                step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                rows, shelves = np.repeat(rows, times), np.repeat(shelves, times)
                down, across = (step, spread[rows] % widths[shelves]) if search else (spread[rows] % heights[shelves], step)
                cell = corners[shelves] + down * widths[shelves] + across
                order = np.argsort(cell, kind="stable")
                rows, cell, points = rows[order], cell[order], points.astype(numbers)
                # Short rows keep Arrow batches small, whose number of rows alone is limited.
                place = np.arange(len(cell)) - np.searchsorted(cell, cell)
                starts = np.flatnonzero(place % max(1, PACKED // points[0].nbytes) == 0)
                ends = np.append(starts, len(cell))
                columns = [
                    pa.array(cell[starts]),
                    pa.array(np.full(len(starts), search)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids.take(pa.array(rows))).cast(kinds.field(2).type),
                    *(pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()) for values in (points[rows], least[rows])),
                ]
                yield pa.record_batch(columns, schema=kinds)

        return run

    def gathered(rows: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Ids, vectors and least scores of some rows of one cell."""
        ids = pa.concat_arrays([r[2].values for r in rows])
        return ids, *(np.frombuffer(b"".join(r[k].as_py() for r in rows), kind).reshape(len(ids), -1).astype(float) for k, kind in ((3, numbers), (4, "f8")))

    def best(held: tuple, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        """The nearest vectors of a cell for some of its queries."""
        (own, points, _), (asking, asked, floor) = held, gathered(rows)
        names, rank = pc.index_in(asking, value_set=own).to_numpy(zero_copy_only=False).astype(float), pc.rank(own, tiebreaker="first").to_numpy()
        step = max(1, SCORES // len(own))
        for k in range(0, len(asked), step):
            ids, some, name = asking[k : k + step], asked[k : k + step], names[k : k + step]
            scores = some @ points.T
            itself = np.flatnonzero(~np.isnan(name))
            scores[itself, name[itself].astype(int)] = -np.inf
            near = scores >= np.maximum(floor[k : k + step], LOWEST)
            many = np.flatnonzero(near.sum(axis=1) > 4 * neighbours)
            if len(many):
                near[many] &= scores[many] >= with_slack(np.maximum(np.partition(scores[many], -neighbours, axis=1)[:, [-neighbours]], LOWEST))
            q, v = np.nonzero(near)
            # Summed alike for each pair, so that equal vectors have equal scores.
            exact = np.concatenate([np.zeros(0), *((some[q[i : i + HELD]] * points[v[i : i + HELD]]).sum(axis=1) for i in range(0, len(q), HELD))])
            order = np.lexsort((rank[v], -exact, q))
            order = order[np.arange(len(q)) - np.searchsorted(q, q) < neighbours]
            yield pa.record_batch([ids.take(pa.array(q[order])), own.take(pa.array(v[order])), pa.array(exact[order])], schema=to_arrow_schema(result))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors of a cell come first and stay; its queries pass by."""
        for _, rows in groupby((r for b in batches for r in zip(*b.columns, strict=True)), key=lambda r: r[0].as_py()):
            held, waiting, count = [], [], 0
            for row in rows:
                if not row[1].as_py():
                    held.append(row)
                    continue
                if isinstance(held, list):
                    if not held:
                        break
                    held = gathered(held)
                    kept = first_copies(*held[:2], neighbours + 1)
                    held = held[0].take(pa.array(kept)), *(part[kept] for part in held[1:])
                waiting.append(row)
                count += len(row[2])
                if count >= ROWS:
                    yield from best(held, waiting)
                    waiting, count = [], 0
            if waiting:
                yield from best(held, waiting)

    columns = ["id", "vector", "spread"]
    met = vectors.select(columns).mapInArrow(into_cells(search=False), cells).unionByName(queries.select(columns).mapInArrow(into_cells(search=True), cells))
    close = met.repartition("cell").sortWithinPartitions("cell", "asked").mapInArrow(compare, result)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return close.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias(id_col), "score")
