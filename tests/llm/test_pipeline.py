"""Test the output of each corpus pipeline stage, including on edge-case rows."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from millrace.llm.documents import read_table
from millrace.session import save_temporary
from tests.llm.corpus import documents, make_random_text, table

BENCHMARK_ITEM = make_random_text(1000, 30)


def write_corpus(spark, data_dir, rows):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = table(
        spark, [(1, BENCHMARK_ITEM), (2, None)], item_id=pa.int64(), text=pa.string()
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean = [(n, make_random_text(n, 300), "xx", "ab"[n >= 10]) for n in range(40)]
    clean += [
        (None, make_random_text(50, 300), None, None),
        (5, make_random_text(51, 20_000), "xx", "b"),
    ]
    unknown_language = [
        (100, None),
        (101, ""),
        (102, "1234"),
        (103, make_random_text(103, 50, "αβγ")),
    ]
    duplicates = [clean[0], (200, clean[1][1].upper()), (201, clean[-1][1] + " more")]
    contaminated = [(300, f"{make_random_text(300, 200)} {BENCHMARK_ITEM}", "xx")]
    data_dir = write_corpus(
        spark, tmp_path, clean + unknown_language + duplicates + contaminated
    )

    corpus_df, id_counts_by_stage = read_table(spark, data_dir, "documents"), []
    expected_dtypes = corpus_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert corpus_df.dtypes == expected_dtypes
        corpus_df = save_temporary(stage(spark, corpus_df, data_dir))
        id_counts_by_stage.append(Counter(row.doc_id for row in corpus_df.collect()))

    expected = [clean + duplicates + contaminated, clean + contaminated, clean]
    assert id_counts_by_stage[:3] == [
        Counter(row[0] for row in rows) for rows in expected
    ]
    mixed, written = id_counts_by_stage[3:]
    assert (
        mixed[0] == 3
        and mixed != id_counts_by_stage[2]
        and mixed.keys() <= id_counts_by_stage[2].keys()
    )
    assert written == mixed


def test_empty_corpus(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.TOKEN_FOLDER_SETTING, str(tmp_path / "tokens"))
    result_df = corpus_pipeline.run(session, write_corpus(spark, tmp_path, []))
    assert (tmp_path / "tokens" / "index").exists()
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.count() == 0
    )
