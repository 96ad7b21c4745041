"""Exact top-k inner-product search with vector-approximation files.

Based on Weber, Schek and Blott, "A quantitative analysis and performance study for
similarity-search methods in high-dimensional spaces" (VLDB 1998). Each component is quantized to a
cell index. Scanning those indices gives lower and upper bounds on each vector's score. Exact
vectors are then scored in descending order of upper bound, until no other can reach the top k.

Vectors are partitioned into pages and queries into blocks. Each page is searched once per block and
returns at most k rows per query, so memory is bounded and the cross join is never materialized.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.operators.skew import num_shuffle_partitions

_QUERIES_PER_SCAN = 128

# Vectors below this squared norm have inner products that fit a signed 64-bit integer.
_MAX_SQUARED_NORM = 2.0**62

# Bounds are computed in doubles and widened by this relative tolerance to cover rounding error.
_ROUNDING = 1e-9

_HITS_SCHEMA = "query_id long, query_hash long, vec_id long, score long"


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 256,
    cell_bits: int = 6,
    page_rows: int = 8192,
    block_rows: int = 32768,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding`, whose components are quantized to `floor(scale * x)`.
    A query never matches its own id, and ties go to the smaller id. Shorter vectors are
    zero-padded. A row is dropped if its id, its vector or a component is null, or if the vector is
    non-finite or too large for 64-bit scores. Duplicate rows in `vectors` are separate candidates,
    while queries are deduplicated. The last three parameters don't affect the result.
    """
    if not (k > 0 and 0 < cell_bits <= 8):
        raise ValueError("k must be positive, and cell_bits from 1 to 8")
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_pages = max(math.ceil(vectors.count() / page_rows), n_cores)
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)

    def assign_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    pages = (
        _quantize_vectors(vectors, scale)
        .withColumn("page", assign_bucket(n_pages))
        .groupBy("page")
        .applyInArrow(
            lambda rows: _build_page_row(rows, cell_bits), f"page int, {Page.SCHEMA}"
        )
        .withColumn("block", explode_buckets(n_blocks))
    )
    query_blocks = (
        _quantize_vectors(queries, scale)
        .distinct()
        .withColumns(
            {"query_hash": F.xxhash64("vector"), "block": assign_bucket(n_blocks)}
        )
        .withColumn("page", explode_buckets(n_pages))
    )
    # Each (page, block) pair is CPU-heavy for its size, so Spark must not coalesce the partitions.
    left, right = (
        df.repartition(num_shuffle_partitions(df), "page", "block").groupBy(
            "page", "block"
        )
        for df in (pages, query_blocks)
    )
    hits = left.cogroup(right).applyInArrow(
        lambda page, block: _search_pages(page, block, k), _HITS_SCHEMA
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = hits.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True, eq=False)
class Page:
    """A partition of vectors sorted by `ids`, with their `exact` components and quantized `cells`.

    Cell `c` of dimension `d` spans `marks[c, d]` to `marks[c + 1, d]`.
    """

    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    exact: np.ndarray

    SCHEMA = "ids binary, marks binary, cells binary, exact binary"

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, cell_bits: int) -> "Page":
        """Build a page by binning each dimension into roughly equal-frequency cells."""
        quantile_indices = (
            np.linspace(0, len(ids) - 1, 2**cell_bits + 1).round().astype(int)
        )
        cell_edges = np.sort(vectors, axis=0)[quantile_indices]
        cells = [
            np.searchsorted(edges, values)
            for edges, values in zip(cell_edges[1:-1].T, vectors.T)
        ]
        return cls(ids, cell_edges, np.array(cells, np.uint8).T, vectors)

    @classmethod
    def from_row(cls, row: dict) -> "Page":
        ids = np.frombuffer(row["ids"], np.int64)
        cells = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1)
        cell_edges = np.frombuffer(row["marks"], np.int32).reshape(-1, cells.shape[1])
        return cls(
            ids,
            cell_edges,
            cells,
            np.frombuffer(row["exact"], np.int32).reshape(cells.shape),
        )

    def to_row(self) -> dict:
        return {name: values.tobytes() for name, values in vars(self).items()}

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute lower and upper score bounds for each query-vector pair from the cells."""
        cell_edges = self.marks.astype(float)
        dimensions = np.arange(self.cells.shape[1])
        centres = (cell_edges[1:] + cell_edges[:-1]) / 2
        radii = (cell_edges[1:] - cell_edges[:-1]) / 2 + _ROUNDING * np.abs(
            cell_edges
        ).max(axis=0)
        approx_scores = queries.astype(float) @ centres[self.cells, dimensions].T
        margin = np.abs(queries).astype(float) @ radii[self.cells, dimensions].T
        return approx_scores - margin, approx_scores + margin

    def read_until_certain(
        self, query: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score rows until the top `k` is final, and return the scored rows and their exact scores.

        Rows whose bounds are negative infinity are skipped.
        """
        threshold = np.partition(lower, -k)[-k] if len(lower) >= k else -np.inf
        rows = np.flatnonzero((upper >= threshold) & (upper > -np.inf))
        rows = rows[np.argsort(-upper[rows])]
        scores = self.exact[rows[:k]] @ query
        while (
            len(scores) < len(rows)
            and upper[rows[len(scores)]] >= np.partition(scores, -k)[-k]
        ):
            next_rows = rows[len(scores) : 2 * len(scores)]
            scores = np.concatenate([scores, self.exact[next_rows] @ query])
        return rows[: len(scores)], scores


def _quantize_vectors(df: DataFrame, scale: float) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Also rejects nulls and NaNs: a null component makes the norm null, and Spark orders NaN last.
    is_valid = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_NORM
    )
    return df.filter(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"),
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to `width` (default: the longest vector)."""
    values, offsets = arrays.unpack_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), width or 1)), np.int32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _build_page_row(rows: pa.Table, cell_bits: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    page = Page.build(rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]), cell_bits)
    columns = {name: [value] for name, value in page.to_row().items()}
    return pa.table({"page": rows["page"][:1], **columns})


def _search_pages(pages: pa.Table, block: pa.Table, k: int) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    results = [np.empty((0, 3), np.int64)]
    for page in map(Page.from_row, pages.to_pylist()):
        queries = _to_matrix(block["vector"], page.exact.shape[1]).astype(np.int64)
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            bounds = zip(*page.bounds(queries[start : start + _QUERIES_PER_SCAN]))
            for query_idx, (lower, upper) in enumerate(bounds, start):
                is_self_match = page.ids == query_ids[query_idx]
                lower[is_self_match] = upper[is_self_match] = -np.inf
                rows, scores = page.read_until_certain(
                    queries[query_idx], lower, upper, k
                )
                hits = np.column_stack(
                    [np.full_like(rows, query_idx), page.ids[rows], scores]
                )
                results.append(hits[np.lexsort((rows, -scores))[:k]])
    query_indices, vec_ids, scores = np.concatenate(results).T
    hashes = block["query_hash"].to_numpy()[query_indices]
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "query_hash": hashes,
            "vec_id": vec_ids,
            "score": scores,
        }
    )
