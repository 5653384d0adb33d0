"""Nearest vectors by largest inner product: multiprobe p-stable hashing.

One more coordinate gives all vectors the same length, so the largest inner
product is the smallest distance.  A table cuts each of a few normal
projections into cells of fixed width; a bucket is one cell of each.  A query
visits buckets in the order of their estimated chance to hold a near vector, for each
vector in them, until the chances sum up to `MASS`.  The tables' candidates are merged
and ranked by the exact product.

Buckets grow in number with the table, so that one holds about `BUCKET` vectors.
Neighbouring ones, which agree in their first cells, form a cell block of about
`BLOCK` vectors.  Queries travel to the blocks that hold buckets they visit, and are
compared with the vectors of those buckets only; just the best few of each block leave
it.  Blocks with far more vectors or queries than usual are cut into slices of both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytide.session import cut_lineage

TABLES, WIDTH, MASS = 2, 2.6, 0.7
BUCKET, BLOCK = 128, 32_768
#: Vectors from which the usual nearness of a near vector is estimated.
SAMPLE = 2000


def _valid(vector: Column) -> Column:
    """Not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors of length 1: scaled, with the rest of the length in one more coordinate."""
    scaled = vectors / longest
    return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))])


class Tables:
    """The projections and offsets of all tables."""

    def __init__(self, dimensions: int, projections: int, shared: int, longest: float, nearness: float) -> None:
        """The first ``shared`` of a table's ``projections`` tell its blocks apart."""
        rng = np.random.default_rng(1)
        self.inside = 16 ** (projections - shared)
        self.longest, self.nearness = longest, nearness
        self.lines = rng.normal(size=(TABLES, projections, dimensions + 1))
        self.shift = rng.uniform(0, WIDTH, size=(TABLES, projections))

    def buckets(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each table, one bucket number a vector."""
        unit = _lifted(vectors, self.longest)
        return [_number(np.floor((unit @ lines.T + shift) / WIDTH)) for lines, shift in zip(self.lines, self.shift, strict=True)]

    def probes(self, query: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(table, buckets), chosen by their chance to hold a vector as near as `nearness`, per vector in them."""
        unit = np.append(query / np.linalg.norm(query), 0)
        spread = math.sqrt(max(1 - self.nearness**2, 1e-6))
        for table, (lines, shift) in enumerate(zip(self.lines, self.shift, strict=True)):
            cells, chance, usual = np.zeros((1, 0)), np.ones(1), np.ones(1)
            for line, offset in zip(lines, shift, strict=True):
                at, length = float(line @ unit), float(line @ line)
                rest = spread * math.sqrt(max(length - at * at, 1e-12) / (len(line) - 1))
                middle = self.nearness * at + offset
                near = np.arange(math.floor((middle - 4 * rest) / WIDTH), math.floor((middle + 4 * rest) / WIDTH) + 1)
                both = np.outer(chance, _shares(near, middle, rest)).ravel()
                every = np.outer(usual, _shares(near, offset, math.sqrt(length / len(line)))).ravel()
                # What is left out on the way is half of what may be missed in all.
                order = np.argsort(-both)
                order = order[: int(np.searchsorted(np.cumsum(both[order]), both.sum() - (1 - MASS) / 2 / len(lines))) + 1]
                cells = np.hstack([cells[order // len(near)], near[order % len(near)][:, None]])
                chance, usual = both[order], every[order]
            order = np.argsort(-chance / np.maximum(usual, 1e-300))
            yield table, _number(cells[order[: int(np.searchsorted(np.cumsum(chance[order]), MASS)) + 1]])


def _shares(cells: np.ndarray, middle: float, spread: float) -> np.ndarray:
    """The share of a normal distribution in each of some neighbouring cells."""
    return np.diff([math.erf((c * WIDTH - middle) / spread / math.sqrt(2)) / 2 for c in [*cells, cells[-1] + 1]])


def _number(cells: np.ndarray) -> np.ndarray:
    """One number for each row of cell numbers, which are kept between -8 and 7."""
    number = np.zeros(len(cells), np.int64)
    for column in cells.T:
        number = number * 16 + np.clip(column, -8, 7).astype(np.int64) + 8
    return number


def _fit(vectors: DataFrame, k: int) -> Tables | None:
    facts = vectors.agg(F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).alias("longest")).first()
    if not facts.n:
        return None
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    unit = _lifted(_matrix(sample), facts.longest)
    queries = unit[:, :-1] / np.linalg.norm(unit[:, :-1], axis=1, keepdims=True)
    products = np.sort(queries @ unit[:, :-1].T, axis=1)[:, ::-1]
    # The sample's vector of this rank is about as near as the last one searched for, or less so.
    rank = min(max(round(k * len(unit) / facts.n), 1), len(unit) - 1)
    nearness = float(np.quantile(products[:, rank], 0.25))
    projections, shared = (round(math.log2(max(facts.n / size, 1))) for size in (BUCKET, BLOCK))
    return Tables(unit.shape[1] - 1, min(max(projections, 1), 15), min(shared, 15), facts.longest, min(max(nearness, 0.05), 0.99))


def _deal_vectors(tables: Tables):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for table, numbers in enumerate(tables.buckets(_matrix(batch.column("vector")))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([table] * batch.num_rows, pa.int32()), pa.array(numbers // tables.inside), pa.array(numbers), *batch.columns],
                        ["table", "block", "bucket", "vec_id", "vector"],
                    )

    return run


def _deal_queries(tables: Tables):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = []
            for i, query in enumerate(_matrix(batch.column("vector"))):
                for table, found in tables.probes(query):
                    found = np.sort(found)
                    blocks, first = np.unique(found // tables.inside, return_index=True)
                    visits += [(i, table, block, part) for block, part in zip(blocks.tolist(), np.split(found, first[1:]), strict=True)]
            if visits:
                row, table, block, buckets = zip(*visits, strict=True)
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table, pa.int32()), pa.array(block), pa.array(buckets, pa.list_(pa.int64())), *(c.take(rows) for c in batch.columns)],
                    ["table", "block", "buckets", "query_id", "query"],
                )

    return run


def best(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best ids but ``own`` and their exact products; ties go to smaller ids."""
    rough = np.where(ids == own, -np.inf, rough)
    least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
    at = np.flatnonzero((rough >= least - 1e-9 * max(1.0, abs(least))) & (rough > -np.inf)) if np.isfinite(least) else np.flatnonzero(rough > -np.inf)
    exact = (vectors[at] * query).sum(axis=1)
    order = np.lexsort((ids[at], -exact))[:k]
    return ids[at][order], exact[order]


def _products(questions: np.ndarray, visited: list[np.ndarray], rows: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Products of queries with the vectors of the buckets they visit; minus infinity elsewhere.  ``buckets`` is sorted."""
    rough = np.full((len(questions), len(rows)), -np.inf)
    asks, wanted = np.repeat(np.arange(len(visited)), [len(v) for v in visited]), np.concatenate(visited)
    order = np.argsort(wanted, kind="stable")
    numbers, first = np.unique(wanted[order], return_index=True)
    starts, ends = np.searchsorted(buckets, numbers), np.searchsorted(buckets, numbers, "right")
    for who, start, end in zip(np.split(asks[order], first[1:]), starts, ends, strict=True):
        if start < end:
            rough[who, start:end] = questions[who] @ rows[start:end].T
    return rough


def _rank(k: int):
    def run(key, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by("bucket")
            asked, ids, buckets = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy(), vectors["bucket"].to_numpy()
            questions, rows = _matrix(queries["query"].combine_chunks()), _matrix(vectors["vector"].combine_chunks())
            visited = queries["buckets"].to_numpy()
            for first in range(0, len(asked), 128):
                part = slice(first, first + 128)
                for i, line in enumerate(_products(questions[part], list(visited[part]), rows, buckets), first):
                    found, score = best(questions[i], asked[i], ids, rows, line, k)
                    for column, values in zip(out, (np.full(len(found), asked[i]), found, score), strict=True):
                        column.append(values)
        return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "vec_id", "score"), out, strict=True)})

    return run


def _slices(rows: DataFrame, name: str) -> DataFrame:
    """Into how many slices each block's ``rows`` are cut."""
    return rows.groupBy("table", "block").agg(F.ceil(F.count("*") / (2 * BLOCK)).cast("int").alias(name))


def _sliced(rows: DataFrame, sizes: DataFrame, own: str, other: str, by: str) -> DataFrame:
    """Each row in one slice of its ``own`` kind, and in all of the ``other`` kind."""
    return (
        rows.join(sizes, ["table", "block"]).withColumn(own, F.pmod(F.xxhash64(by), own).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
    )


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of ``vectors`` (vec_id, embedding) for each row that ``queries`` selects.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller
    vec_id.  Vectors that are null or zero or hold null, infinite or NaN
    components take no part; nor do those without a vec_id or of another length
    than most.  A repeated vec_id stands for its first vector in sorted order.
    """
    usable = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    ).filter(_valid(F.col("vector")) & F.col("vec_id").isNotNull())
    size = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    one = usable.filter(F.size("vector") == (size.size if size else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    one = cut_lineage(one)
    tables = _fit(one, k)
    if tables is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dealt = one.select("vec_id", "vector").mapInArrow(_deal_vectors(tables), "table int, block long, bucket long, vec_id long, vector array<double>")
    visits = cut_lineage(
        one.filter("asks").select("vec_id", "vector").mapInArrow(
            _deal_queries(tables), "table int, block long, buckets array<long>, query_id long, query array<double>"
        )
    )
    sizes = _slices(dealt, "of_vectors").join(_slices(visits, "of_queries"), ["table", "block"])
    keys = ["table", "block", "of_vectors", "of_queries"]
    rows = _sliced(dealt, sizes, "of_vectors", "of_queries", "vec_id").groupBy(*keys)
    found = _sliced(visits, sizes, "of_queries", "of_vectors", "query_id").groupBy(*keys).cogroup(rows).applyInArrow(
        _rank(k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
