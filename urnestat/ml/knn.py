"""k-nearest-neighbour classification as a pruned distance join.

Exact search without comparing every test row with every training row:

1. A few pivot rows are drawn from the training set (a seeded hash order; only the pivots
   and one radius and row count per cell reach the driver). Every training row joins the
   cell of its nearest pivot.
2. Every test row is compared with the rows of the cell that it lies in itself. The k-th
   nearest of them bounds how far its neighbours can be.
3. A cell can hold a nearer row only if its pivot is no farther than that bound plus the
   cell's radius (triangle inequality). The test row is sent to those cells only, and each
   returns its nearest rows within the bound.
4. The k nearest of all found rows vote, equal distances in the order of (training id,
   label): most frequent label, ties to the label first in code-point order.

:func:`approx_knn_predict` looks for the neighbours in a tree of small cells instead
(:mod:`urnestat.ml.cell_tree`), which costs each test row the same in a table of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urnestat.ml.cell_tree import CellTree
from urnestat.session import materialize

K = 7
# Shares of the values that are far above their rounding errors.
EPS, ROUNDING = 1e-9, 1e-13
# Training rows per cell. Comparing rows costs less than sending a test row to one more cell.
CELL_ROWS = 1000
MIN_PIVOTS = 8
# Distances that a task holds at once, and test rows that meet a cell's rows in one group.
DISTANCES_AT_ONCE = 1 << 17
GROUP_ROWS = 50_000


def _vector(features: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in features])


def _dist2(a: Column, b: Column) -> Column:
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of vectors, one row each."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    return np.concatenate([np.empty((0, width)), *[c.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) for c in chunks]])


def _distances2(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For some rows of ``a`` at a time: where they are, their squared distances from all rows
    of ``b``, and how far each row's distances may be off."""
    step, squares, others = max(1, DISTANCES_AT_ONCE // max(len(b), 1)), (a * a).sum(axis=1), (b * b).sum(axis=1)
    for start in range(0, len(a), step):
        here = slice(start, start + step)
        d = a[here] @ (-2 * b.T)
        d += squares[here, None]
        d += others
        yield here, np.maximum(d, 0, out=d), ROUNDING * (squares[here] + others.max(initial=0))


def _first_copies(train: DataFrame, k: int) -> DataFrame:
    """Of equal rows only the first k can ever be among the k nearest."""
    first = Window.partitionBy("_tv").orderBy("_tid", "_tlabel")
    return train.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r")


def _nearest_pivot(pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to rows whose last column is a vector the cell of its nearest pivot and the distance."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, far = np.zeros(batch.num_rows, dtype=np.int32), np.zeros(batch.num_rows)
            for here, d, off in _distances2(_matrix(batch.columns[-1], pivots.shape[1]), pivots):
                cell[here], far[here] = d.argmin(axis=1), np.sqrt(d.min(axis=1) + off)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(far)], [*batch.schema.names, "_cell", "_far"])
    return assign


def _cells_within(pivots: np.ndarray, radius: np.ndarray, sizes: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(_qkey, _qv, _bound)`` once for each cell that can hold a row within the bound. Where
    that is infinite, the cells nearest by their farthest row that hold k rows set it."""
    filled = np.flatnonzero(sizes)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch["_bound"].to_numpy(zero_copy_only=False)
            for here, d, off in _distances2(_matrix(batch["_qv"], pivots.shape[1]), pivots[filled]):
                bound = given[here].copy()
                for i in np.flatnonzero(np.isinf(bound)):
                    farthest = np.sqrt(d[i] + off[i]) + radius[filled]
                    order = np.argsort(farthest)
                    enough = np.flatnonzero(np.cumsum(sizes[filled][order]) >= k)
                    bound[i] = farthest[order[enough[0]]] * (1 + EPS) if len(enough) else np.inf
                rows, cells = np.nonzero(d <= (bound[:, None] + radius[filled]) ** 2 * (1 + EPS) + off[:, None])
                near = batch.select(["_qkey", "_qv"]).take(pa.array(rows + here.start))
                yield pa.RecordBatch.from_arrays([*near.columns, pa.array(bound[rows]), pa.array(filled[cells].astype(np.int32))],
                                                 ["_qkey", "_qv", "_bound", "_cell"])
    return probe


def _meet(points: DataFrame, train: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str, portions: int) -> DataFrame:
    """``find`` for the points and the training rows of each cell. The points of a cell are
    dealt over ``portions`` groups, so that one which holds most of them is shared out."""
    points = points.withColumn("_portion", F.pmod(F.hash("_qkey"), F.lit(portions)))
    train = train.withColumn("_portion", F.explode(F.sequence(F.lit(0), F.lit(portions - 1))))
    return points.groupBy("_cell", "_portion").cogroup(train.groupBy("_cell", "_portion")).applyInArrow(find, schema)


def knn_predict(train: DataFrame, test: DataFrame, features: list[str], label: str,
                id_col: str = "code_geo", k: int = K, n_pivots: int | None = None,
                seed: int = 42) -> DataFrame:
    """Predicted label for every test row: ``test`` columns plus ``predicted``."""
    width = len(features)
    tr = materialize(_first_copies(train.select(F.col(id_col).alias("_tid"), F.col(label).alias("_tlabel"),
                                                _vector(features).alias("_tv")), k))
    if n_pivots is None:
        n_pivots = max(MIN_PIVOTS, tr.count() // CELL_ROWS)
    order = F.xxhash64(F.lit(seed), "_tid", "_tlabel", "_tv")
    pivots = np.array([r["_tv"] for r in tr.orderBy(order, "_tid", "_tlabel").limit(n_pivots).select("_tv").collect()])
    if not len(pivots):
        raise ValueError("no training rows")
    placed = "_cell int, _far double"
    tr = materialize(tr.mapInArrow(_nearest_pivot(pivots), f"_tid {tr.schema['_tid'].dataType.simpleString()}, _tlabel string, _tv array<double>, {placed}"))
    radius, sizes = np.zeros(len(pivots)), np.zeros(len(pivots), dtype=np.int64)
    for cell, far, n in tr.groupBy("_cell").agg(F.max("_far"), F.count(F.lit(1))).collect():
        radius[cell], sizes[cell] = far, n
    tr = tr.drop("_far")

    # The checkpoint fixes each test row's id.
    te = materialize(test.withColumn("_qv", _vector(features)).withColumn("_qkey", F.monotonically_increasing_id()))
    portions = -(-te.count() // GROUP_ROWS) or 1

    def bound(points: pa.Table, rows: pa.Table) -> pa.Table:
        """How far the k-th nearest row of the own cell is."""
        found = np.full(len(points), np.inf)
        if len(rows) >= k:
            for here, d, off in _distances2(_matrix(points["_qv"], width), _matrix(rows["_tv"], width)):
                found[here] = np.sqrt(np.partition(d, k - 1, axis=1)[:, k - 1] + off) * (1 + EPS)
        return pa.table({"_qkey": points["_qkey"], "_qv": points["_qv"], "_bound": found})

    def nearest(points: pa.Table, rows: pa.Table) -> pa.Table:
        """Up to k nearest rows of the cell within each point's bound."""
        rows = rows.sort_by([("_tid", "ascending"), ("_tlabel", "ascending")])
        limit, found = points["_bound"].to_numpy() ** 2 * (1 + EPS), [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        a, b = _matrix(points["_qv"], width), _matrix(rows["_tv"], width)
        for here, d, off in _distances2(a, b):
            most = limit[here]
            if d.shape[1] > k:
                most = np.minimum(most, np.partition(d, k - 1, axis=1)[:, k - 1] + off)
            point, row = np.nonzero(d <= (most + off)[:, None])
            # Summed feature by feature without rounding errors of its own, so that equals tie.
            near = sum((x[here][point] - y[row]) ** 2 for x, y in zip(a.T, b.T))
            # Points in order, the rows of each by distance and then as sorted above.
            by = np.lexsort((row, near, point))
            place = np.arange(len(by)) - np.searchsorted(point, point[by])
            by = by[place < k]
            found.append((point[by] + here.start, row[by], near[by]))
        point, row, near = (np.concatenate(part) for part in zip(*found))
        return pa.table({"_qkey": points["_qkey"].take(pa.array(point)), "_d2": near,
                         "_tid": rows["_tid"].take(pa.array(row)), "_tlabel": rows["_tlabel"].take(pa.array(row))})

    own = te.select("_qkey", "_qv").mapInArrow(_nearest_pivot(pivots), f"_qkey long, _qv array<double>, {placed}").drop("_far")
    bounded = _meet(own, tr, bound, "_qkey long, _qv array<double>, _bound double", portions)
    probes = bounded.mapInArrow(_cells_within(pivots, radius, sizes, k), "_qkey long, _qv array<double>, _bound double, _cell int")
    pairs = _meet(probes, tr, nearest, f"_qkey long, _d2 double, _tid {tr.schema['_tid'].dataType.simpleString()}, _tlabel string", portions)
    return _vote(te.select(*test.columns, "_qkey"), pairs, k)


def _vote(test: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """``test`` with the most frequent label of the ``k`` nearest training rows among
    ``pairs(_qkey, _d2, _tid, _tlabel)``."""
    w = Window.partitionBy("_qkey").orderBy("_d2", "_tid", "_tlabel")
    nearest = pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    votes = nearest.groupBy("_qkey", "_tlabel").agg(F.count(F.lit(1)).alias("_votes"))
    winner = votes.groupBy("_qkey").agg(
        F.min(F.struct((-F.col("_votes")).alias("v"), F.col("_tlabel").alias("l"))).getField("l")
        .alias("predicted"))
    return test.join(winner, "_qkey", "left").drop("_qkey")


def approx_knn_predict(train: DataFrame, test: DataFrame, features: list[str], label: str,
                       id_col: str = "code_geo", k: int = K) -> DataFrame:
    """``knn_predict`` with neighbours from the cells nearest to each test row only."""
    tr = train.select(F.col(id_col).alias("_tid"), F.col(label).alias("_tlabel"), _vector(features).alias("_tv"))
    tree = CellTree.build(_first_copies(tr, k), "_tv")
    te = materialize(test.withColumn("_qv", _vector(features)).withColumn("_qkey", F.monotonically_increasing_id()))
    near = tree.nearest_cells(te.select("_qkey", "_qv"), "_qkey", "_qv")
    # Each cell gives its k nearest rows only, so that the others are never sorted by test row.
    cells = tree.rows.groupBy("cell").agg(F.collect_list(F.struct("_tid", "_tlabel", "_tv")).alias("_rows"))
    found = F.transform("_rows", lambda r: F.struct(_dist2(F.col("_qv"), r["_tv"]).alias("_d2"), r["_tid"].alias("_tid"), r["_tlabel"].alias("_tlabel")))
    pairs = near.join(cells, "cell").select("_qkey", F.inline(F.slice(F.sort_array(found), 1, k)))
    return _vote(te.select(*test.columns, "_qkey"), pairs, k)
