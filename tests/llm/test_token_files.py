"""Test token file round trips and compare each component with a reference implementation."""

import random
import struct
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.documents import read_table
from millrace.llm.framing import crc32c, encode_tfrecords, decode_tfrecords
from millrace.llm.subwords import SubwordEncoder, tokenizer_path
from millrace.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text


def encode_with_reference_tokenizer(texts, vocabulary=queries.VOCABULARY):
    tokenizer = Tokenizer.from_file(tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def bitwise_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (crc & 1) * 0x82F63B78
    return crc ^ 0xFFFFFFFF


@pytest.fixture(scope="module")
def encoder(spark):
    return SubwordEncoder(spark, tokenizer_path(queries.VOCABULARY))


def test_checksums():
    messages = [
        random.Random(n).randbytes(n) for n in (0, 1, 3, 4, 127, 128, 129, 1000, 5000)
    ]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]


def test_tfrecord_layout():
    def pack_masked_crc(message):
        crc = bitwise_crc32c(message)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 3)
    record = length + pack_masked_crc(length) + b"abc" + pack_masked_crc(b"abc")
    assert encode_tfrecords([b"abc"]) == record and decode_tfrecords([record]) == [
        b"abc"
    ]
    for position, byte in enumerate(record):
        with pytest.raises(ValueError, match="damaged"):
            decode_tfrecords(
                [record[:position] + bytes([byte ^ 1]) + record[position + 1 :]]
            )


@pytest.mark.parametrize("vocabulary", [queries.VOCABULARY, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        *"ab1.,!'- \n\t \x85 é日😀\x1f",
        " ",
        "\n\n",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    ids, offsets = SubwordEncoder(spark, tokenizer_path(vocabulary)).encode(
        pa.array(texts)
    )
    assert [
        ids[a:b].tolist() for a, b in pairwise(offsets)
    ] == encode_with_reference_tokenizer(texts, vocabulary)


def test_rank_file_encoder_matches_reference_tokenizer(spark):
    texts = [text or "" for _, text in make_edge_case_rows(2000)]
    encoder = SubwordEncoder(spark, tokenizer_path(queries.VOCABULARY_AS_RANKS))
    ids, offsets = encoder.encode(pa.array(texts))
    assert [
        ids[a:b].tolist() for a, b in pairwise(offsets)
    ] == encode_with_reference_tokenizer(texts)


def test_query_matches_reference_tokenizer(spark, small_sample):
    rows = sorted(
        read_table(spark, small_sample, "documents").select("doc_id", "text").collect()
    )
    records = [
        [*ids, 2] for ids in encode_with_reference_tokenizer(row.text for row in rows)
    ]
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for row, ids, start in zip(
            rows, records, accumulate(map(len, records), initial=0)
        )
    ]
    assert (
        sorted(map(tuple, queries.token_records(spark, small_sample).collect()))
        == expected
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_ordered_and_shuffled(
    spark, encoder, tmp_path, end_id
):
    rows = make_edge_case_rows() + [(n, make_random_text(n, n)) for n in range(60)]
    output_dir = str(tmp_path / "to kens")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(documents(spark, rows), output_dir, encoder, end_id)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "to kens" / "records").iterdir())) > 1

    ordered = read_token_files(spark, output_dir).collect()
    doc_ids, texts = zip(*rows)
    expected = Counter(
        (n, (*ids, end_id))
        for n, ids in zip(doc_ids, encode_with_reference_tokenizer(texts))
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in ordered) == expected
    assert [row.doc_id for row in ordered] == sorted(
        doc_ids, key=lambda n: (n is None, n or 0)
    )
    offsets = list(accumulate((len(row.ids) for row in ordered), initial=0))
    assert [row.start for row in ordered] == offsets[:-1]

    shuffled = read_token_files(spark, output_dir, shuffle_seed=1).collect()
    assert (
        shuffled != ordered and sorted(shuffled, key=lambda row: row.start) == ordered
    )


def test_detects_corruption_and_rejects_overwrite(spark, encoder, tmp_path):
    corpus_df = documents(spark, [(1, make_random_text(1, 50))])
    output_dir = tmp_path / "tokens"
    write_token_files(corpus_df, str(output_dir), encoder, 2)
    with pytest.raises(FileExistsError):
        write_token_files(corpus_df, str(output_dir), encoder, 2)
    (file,) = (output_dir / "records").iterdir()
    file.write_bytes(file.read_bytes()[:20] + b"??" + file.read_bytes()[22:])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_table(spark):
    assert queries.export_tokens(documents(spark, [])).count() == 0
