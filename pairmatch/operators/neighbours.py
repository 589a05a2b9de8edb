"""Pairs of close vectors in a whole table, found through an index of cells.

Every vector is put into one cell in each of several tables.  A cell is named by the axes
that lie nearest to the vector after a few random rotations (cross-polytope hashing), so close
vectors often share one.  With the number of vectors, cells get smaller by using more
rotations, and more tables keep the chance of a pair to meet: the index is laid out by
measuring that chance on random pairs at the threshold itself.

Only vectors that share a cell are compared: a whole cell at once as a matrix product of rounded
vectors, then the close ones exactly.  Comparing is so much cheaper than sending a vector to
another cell that cells are large and tables few.  Equal vectors are indexed once.  A cell may hold
any number of vectors: large ones are cut into parts, and every two parts are compared in a task
of their own, so no pair in a cell is left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairmatch.functions import vectors
from pairmatch.session import run_dir
from pairmatch.sources import files

#: Share of the pairs at the threshold that meet in some cell; closer ones meet more often.
RECALL = 0.92
#: Sending a vector to one more cell costs as much as comparing it with so many others.
ROW_COST = 20_000
MOST_ROTATIONS = 8
#: Cells with more members are cut into parts; at most so many cells can be named in a broadcast.
LARGE_CELL, MOST_LARGE_CELLS = 50_000, 10_000
#: Vectors travel as unit vectors in half precision, which changes a cosine by less than this.
ROUNDING = 0.002
#: Rows and columns of the products that are held at once.
TILE = 2_048
_TRIALS = 20_000


@dataclass(frozen=True)
class Layout:
    """How many cells a vector gets, and how many rotations name each."""
    tables: int
    rotations: int
    seed: int = 7

    @staticmethod
    def plan(n: int, width: int, threshold: float, recall: float = RECALL) -> Layout:
        """The layout for ``n`` vectors, from random pairs whose cosine is ``threshold``."""
        rng = np.random.default_rng(11)
        a = rng.standard_normal((_TRIALS, width))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b = rng.standard_normal((_TRIALS, width))
        b -= (a * b).sum(axis=1, keepdims=True) * a
        norm = np.linalg.norm(b, axis=1, keepdims=True)
        b = threshold * a + math.sqrt(max(1 - threshold**2, 0)) * np.divide(b, norm, out=b, where=norm > 0)
        meet = max(float((_nearest_axis(a) == _nearest_axis(b)).mean()), 1e-3)

        def tables_for(rotations: int) -> int:
            return max(math.ceil(math.log(1 - recall) / math.log1p(-min(meet**rotations, 1 - 1e-9))), 1)

        def cost(rotations: int) -> float:
            return tables_for(rotations) * (ROW_COST + n / (2 * width) ** rotations)

        rotations = min(range(1, MOST_ROTATIONS + 1), key=cost)
        return Layout(tables_for(rotations), rotations)


def _nearest_axis(x: np.ndarray) -> np.ndarray:
    """Number of the axis, or its opposite, that lies nearest to each row."""
    axis = np.abs(x).argmax(axis=1)
    return 2 * axis + (x[np.arange(len(x)), axis] < 0)


def _cells(layout: Layout, rows: Callable):
    """``rows(width, cells, ids, vectors)`` of the vectors in batches of ``id`` and ``vec``, one table after the other."""
    rotations: dict[int, list] = {}

    def turns(width: int) -> list:
        if width not in rotations:
            rng = np.random.default_rng((layout.seed, width))
            rotations[width] = [np.linalg.qr(rng.standard_normal((width, width)))[0]
                                for _ in range(layout.tables * layout.rotations)]
        return rotations[width]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["vec"].str.len(), sort=False):
                x = np.stack(part["vec"].to_list()).astype(np.float64)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for table in range(layout.tables):
                    name = np.full(len(x), table, dtype=np.int64)
                    for turn in turns(int(width))[table * layout.rotations:(table + 1) * layout.rotations]:
                        name = name * (2 * int(width) + 1) + _nearest_axis(x @ turn)
                    yield rows(int(width), name, part["id"].to_numpy(), x)

    return run


def _sizes(width, cells, ids, x) -> pd.DataFrame:
    cell, n = np.unique(cells, return_counts=True)
    return pd.DataFrame({"width": width, "cell": cell, "n": n})


def _members(width, cells, ids, x) -> pd.DataFrame:
    return pd.DataFrame({"width": width, "cell": cells, "id": ids, "unit": [v.tobytes() for v in x.astype("<f2")]})


def _in_parts(members: DataFrame, cell: list[str], sizes: DataFrame) -> DataFrame:
    """``members`` with their ``part`` of the cell, once for each two parts ``lo <= hi`` that they are compared in."""
    limit = F.greatest(F.lit(LARGE_CELL), F.floor(F.col("total") / MOST_LARGE_CELLS))
    large = (sizes.crossJoin(F.broadcast(sizes.agg(F.sum("n").alias("total")))).where(F.col("n") > limit)
             .select(*cell, F.ceil(F.col("n") / limit).cast("int").alias("parts")))
    return (members.join(F.broadcast(large), cell, "left").fillna(1, ["parts"])
            .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"lo": F.least("part", "other"), "hi": F.greatest("part", "other")}).drop("parts", "other"))


def _close_in_cells(threshold: float):
    """Ids of close vectors among rows that come sorted by ``width``, ``cell``, ``lo`` and ``hi``."""
    def compare(key, members):
        width, _, lo, hi = key
        ids, part, units = (np.concatenate(column) for column in zip(*members))
        x = np.frombuffer(b"".join(units), dtype="<f2").reshape(-1, width).astype(np.float32)
        left, right = np.flatnonzero(part == lo), np.flatnonzero(part == hi)
        for i in range(0, len(left), TILE):
            a = left[i:i + TILE]
            for j in range(i if lo == hi else 0, len(right), TILE):
                b = right[j:j + TILE]
                at, to = np.divmod(np.flatnonzero(x[a] @ x[b].T >= threshold - ROUNDING), len(b))
                one, two = ids[a[at]], ids[b[to]]
                new = one < two if lo == hi and i == j else one != two
                if new.any():
                    yield pd.DataFrame({"left_id": np.minimum(one, two)[new], "right_id": np.maximum(one, two)[new]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, members = None, []
        for batch in batches:
            names = batch[["width", "cell", "lo", "hi"]].to_numpy()
            edges = np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *edges], [*edges, len(batch)]):
                if start < end:
                    if key != tuple(names[start]):
                        if members:
                            yield from compare(key, members)
                        key, members = tuple(names[start]), []
                    members.append(tuple(batch[c].to_numpy()[start:end] for c in ("id", "part", "unit")))
        if members:
            yield from compare(key, members)

    return run


def close_pairs(rows: DataFrame, threshold: float, recall: float = RECALL, id_col: str = "item_id",
                vector_col: str = "name_vec") -> DataFrame:
    """``left_id``, ``right_id``, ``cosine``: two different ids whose vectors have at least that cosine.

    ``left_id`` is the smaller id and no pair comes twice.  Every cosine is exact and none is below
    ``threshold``; of the pairs at the threshold, about ``1 - recall`` may be missing, of closer ones
    fewer.  Equal vectors always pair.  Null, empty and all-zero vectors, vectors with a null or
    NaN in them and rows without an id have no pairs, nor do vectors of different length.  Of rows
    that repeat an id, each vector counts.
    """
    spark = rows.sparkSession
    keep = lambda df, step: files.stored(df, run_dir(spark, step))
    vec = F.col(vector_col)
    usable = (rows.select(F.col(id_col).alias("id"), vec.alias("vec"), vectors.norm(vec).alias("norm"))
              .where("id IS NOT NULL AND norm > 0 AND NOT isnan(norm) AND norm < double('infinity')"))
    # Equal vectors form one class, named by two hashes and indexed once.
    listed = keep(usable.select("id", "vec", F.xxhash64("vec").alias("h1"),
                                F.xxhash64(F.lit("second"), "vec").alias("h2")), "vectors")
    classes = keep(listed.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.first("vec").alias("vec"))
                   .withColumn("id", F.monotonically_increasing_id()), "vector_classes")
    n, width = classes.agg(F.count(F.lit(1)), F.max(F.size("vec"))).first()
    layout = Layout.plan(n, width or 1, threshold, recall)
    vecs, cell = classes.select("id", "vec"), ["width", "cell"]
    sizes = keep(vecs.mapInPandas(_cells(layout, _sizes), "width int, cell long, n long")
                 .groupBy(*cell).agg(F.sum("n").alias("n")), "cell_sizes")
    members = vecs.mapInPandas(_cells(layout, _members), "width int, cell long, id long, unit binary")
    order = [*cell, "lo", "hi"]
    met = (_in_parts(members, cell, sizes).repartition(*order).sortWithinPartitions(*order)
           .mapInPandas(_close_in_cells(threshold), "left_id long, right_id long").distinct())
    side = lambda c: classes.select(F.col("id").alias(f"{c}_id"), F.col("vec").alias(f"{c}_vec"))
    exact = vectors.cosine(F.col("left_vec"), F.col("right_vec"))
    near = keep(met.join(side("left"), "left_id").join(side("right"), "right_id").select(
        "left_id", "right_id", exact.alias("cosine")).where(F.col("cosine") >= threshold), "close_classes")

    # Back from classes to ids; the classes of most pairs hold one id.
    ids = listed.join(classes.select("h1", "h2", F.col("id").alias("class"), "n"), ["h1", "h2"])
    of = lambda c, side: ids.select(F.col("class").alias(side), F.col("id").alias(c))
    across = near.join(of("a", "left_id"), "left_id").join(of("b", "right_id"), "right_id").select("a", "b", "cosine")
    copies = ids.where("n > 1").select("class", "id")
    itself = classes.where("n > 1").select(F.col("id").alias("class"), vectors.cosine(F.col("vec"), F.col("vec")).alias("cosine"))
    dealt = _in_parts(copies, ["class"], classes.where("n > 1").select(F.col("id").alias("class"), "n"))
    half = lambda c, side: dealt.where(F.col("part") == F.col(side)).select("class", "lo", "hi", F.col("id").alias(c))
    within = (half("a", "lo").join(half("b", "hi"), ["class", "lo", "hi"]).where("lo < hi OR a < b")
              .join(itself, "class").select("a", "b", "cosine"))
    return (across.union(within).where("a <> b").select(
        F.least("a", "b").alias("left_id"), F.greatest("a", "b").alias("right_id"), "cosine")
        .groupBy("left_id", "right_id").agg(F.max("cosine").alias("cosine")))
