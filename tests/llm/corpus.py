"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "size",
    "hash",
    "row",
    "key_id",
    "fingerprint",
    "shard",
    "ids",
    "label",
    "copies",
    "secrets",
    "n_items",
    "a.b",
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame, padding short rows with nulls and adding `CONFLICTING_COLUMN_NAMES`."""
    records = [
        dict(zip(column_types, row)) | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
        for row in rows
    ]
    schema = pa.schema(
        column_types | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
    )
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows of `doc_id`, `text` and optionally `lang` and `source`."""
    string_type = pa.string()
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=string_type,
        lang=string_type,
        source=string_type,
    )


def make_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate `n_words` space-separated random words from the given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows with null and duplicate IDs, and null, blank, long, repeated and non-ASCII text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "One"),
        (904, "Ünï ÇÖDE x y 日本語のテキスト 😀😀 \x00 İß\x85 é " * 4),
        (905, make_random_text(905, long_text_words)),
        (906, make_random_text(906, 40)),
        (906, make_random_text(906, 40)),
        (907, make_random_text(907, 40)),
        (907, make_random_text(908, 40)),
        (None, make_random_text(909, 40)),
        (None, make_random_text(906, 40)),
        (-5, "la " * 500),
    ]


def collect_row_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of row tuples."""
    return Counter(map(tuple, df.collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if `df` has been executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs in a Python worker."""
    return any(
        name in get_physical_plan(df) for name in ("Python", "Pandas", "InArrow")
    )
