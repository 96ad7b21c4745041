"""Test top-k search against SQL and brute force."""

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import queries, sql
from millrace.llm.search import Page, top_k
from tests.llm.corpus import collect_row_multiset, table


def create_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def brute_force_top_k(rows, query_rows, k):
    def quantized_dot(a, b):
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))

    for query_id, query in query_rows:
        neighbors = sorted(
            (-quantized_dot(query, candidate), n)
            for n, candidate in rows
            if n != query_id
        )[:k]
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(neighbors, 1)
        )


def test_query_matches_reference_sql(spark, small_sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_sample}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = Counter(conn.sql(sql.NEAREST_EMBEDDINGS).fetchall())
    assert (
        expected
        and collect_row_multiset(queries.nearest_embeddings(spark, small_sample))
        == expected
    )


@pytest.mark.parametrize(
    "division", [{}, {"cell_bits": 1, "page_rows": 20, "block_rows": 7}]
)
def test_ties_and_edge_case_rows(spark, division):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(300, 6)).tolist()))
    rows += [(400 + n, [2.0] * 6) for n in range(100)] + rows[:3]
    rows += [
        (600, []),
        (601, [0.0] * 6),
        (602, [1.5]),
        (603, [1.0] * 9),
        (604, [3e6, -3e6]),
    ]
    invalid_rows = [(None, [9.0]), (700, None), (701, [9.0, None]), (702, [math.nan])]
    invalid_rows += [(703, [math.inf]), (704, [1e30])]
    query_rows = rows[:10] + rows[350:352] + rows[-5:]
    embeddings_df = create_embeddings_df(spark, rows + invalid_rows)
    queries_df = create_embeddings_df(spark, query_rows * 2 + invalid_rows)
    actual_df = top_k(embeddings_df, queries_df, 5, **division)
    assert collect_row_multiset(actual_df) == Counter(
        brute_force_top_k(rows, query_rows, 5)
    )


def test_fewer_candidates_than_k(spark):
    two_row_df = create_embeddings_df(spark, [(1, [1.0]), (2, [-1.0])])
    empty_df = create_embeddings_df(spark, [])
    assert collect_row_multiset(top_k(two_row_df, two_row_df, 5)) == {
        (1, 1, 2, -65536): 1,
        (2, 1, 1, -65536): 1,
    }
    assert (
        top_k(two_row_df, empty_df, 5).count()
        == top_k(empty_df, two_row_df, 5).count()
        == 0
    )


def test_score_bounds_hold_and_prune_most_reads():
    vectors = np.random.default_rng(1).normal(0, 30, (4000, 64)).astype(np.int32)
    page = Page.build(np.arange(4000), vectors, cell_bits=6)
    query = vectors[0].astype(np.int64)
    (lower,), (upper,) = page.bounds(query[None])
    assert ((lower <= vectors @ query) & (vectors @ query <= upper)).all()
    rows, scores = page.read_until_certain(query, lower, upper, k=5)
    assert sorted(scores)[-5:] == sorted(vectors @ query)[-5:] and len(rows) < 100
