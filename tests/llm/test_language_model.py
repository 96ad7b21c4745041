"""Test the attention model's numerics and held-out likelihood, and the unigram baseline."""

import math
import re
import string
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import attention, queries
from millrace.llm.attention import (
    ForwardPass,
    HuffmanTree,
    Weights,
    ContextWindows,
    initial_weights,
)
from millrace.llm.documents import in_fold, read_table, row_key
from millrace.llm.language_model import (
    fit_language_model,
    log10_probability,
    subword_ids,
)
from millrace.llm.subwords import SubwordEncoder, tokenizer_path
from millrace.llm.unigrams import count_words, compute_word_stats, unigram_scores
from millrace.session import save_temporary
from tests.llm.corpus import documents, make_edge_case_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
N_IDS, WIDTH = 106, 4
TREE = HuffmanTree.build(np.arange(N_IDS) ** 2)


def random_weights():
    return np.random.default_rng(0).normal(0, 0.7, len(initial_weights(TREE, WIDTH, 0)))


def run_forward_pass(flat_weights, ids, context=8, overlap=3):
    tokens = TREE.leaves[np.array(ids, int)]
    offsets = np.array([0, len(ids)])
    windows = ContextWindows.over(tokens, offsets, TREE.leaves[-1], context, overlap)
    return ForwardPass(
        Weights.viewing(flat_weights, TREE.edges, WIDTH),
        TREE.edges,
        windows,
        for_learning=True,
    )


def compute_unigram_baseline(texts, training_texts):
    def tokenize(text):
        return [
            *re.findall(
                r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
            ),
            None,
        ]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    for tokens in map(tokenize, texts):
        score = sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), total, pytest.approx(score)


@pytest.mark.parametrize("overlap", [0, 3, 7])
def test_windows_score_every_token_once(overlap):
    texts = [list(range(1, n + 1)) for n in (0, 1, 7, 0, 8, 9, 12, 13, 40)]
    offsets = np.cumsum([0, *map(len, texts)])
    windows = ContextWindows.over(
        np.concatenate(texts).astype(int), offsets, 0, 8, overlap
    )
    for index, text in enumerate(texts):
        doc_mask = windows.is_scored & (windows.owner == index)[:, None]
        assert windows.targets[doc_mask].tolist() == [*text, 0]
        assert windows.inputs[doc_mask].tolist() == [0, *text]


def test_predictions_are_normalized_and_causal():
    flat_weights = random_weights()
    scores = np.array(
        [
            run_forward_pass(flat_weights, [5, 9, n]).log_probabilities()[0]
            for n in range(N_IDS)
        ]
    )
    assert np.exp(scores[:, 2]).sum() == pytest.approx(1)
    assert np.allclose(scores[:, :2], scores[0, :2])
    assert run_forward_pass(flat_weights, [6, 9, 0]).log_probabilities()[
        0, 2
    ] != pytest.approx(scores[0, 2])


@pytest.mark.parametrize("block_tokens", [8, 4096])
def test_gradients_match_finite_differences(monkeypatch, block_tokens):
    monkeypatch.setattr(attention, "_BLOCK_TOKENS", block_tokens)
    flat_weights = random_weights()
    ids = np.random.default_rng(1).integers(0, N_IDS, 30)
    gradient = np.zeros_like(flat_weights)
    gradient_views = Weights.viewing(gradient, TREE.edges, WIDTH)
    for view, (rows, values) in zip(
        gradient_views, run_forward_pass(flat_weights, ids).gradients()
    ):
        view[rows] = values
    for step in np.random.default_rng(2).normal(0, 1e-6, (5, len(flat_weights))):
        log_prob_plus, log_prob_minus = (
            run_forward_pass(flat_weights + s, ids).log_probabilities().sum()
            for s in (step, -step)
        )
        assert (log_prob_minus - log_prob_plus) / 2 == pytest.approx(
            gradient @ step, rel=1e-4
        )


def test_subword_ids_encode_lowercased_words_without_truncation(spark):
    path = tokenizer_path(queries.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    rows = [*make_edge_case_rows(3000), (1, "\tOne  ÉTÉ,\r\none\xa0x ")]
    tokenizer.encode_special_tokens = True
    encoder = SubwordEncoder(spark, tokenizer_path(queries.VOCABULARY_AS_RANKS))
    for text, packed_ids in (
        documents(spark, rows).select("text", subword_ids(encoder)).collect()
    ):
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        expected = tokenizer.encode("".join(f" {word}" for word in words)).ids
        assert np.frombuffer(packed_ids, "<u2").tolist() == expected


def test_context_improves_held_out_likelihood(spark, small_sample):
    encoder = SubwordEncoder(spark, tokenizer_path(queries.VOCABULARY))
    is_held_out = in_fold(2, 7)
    corpus_df = read_table(spark, small_sample, "documents").repartition(3)
    encoded_df = save_temporary(
        corpus_df.select("doc_id", subword_ids(encoder).alias("ids"))
    )
    model = fit_language_model(encoded_df.filter(~is_held_out), encoder.vocabulary_size)
    baseline_model = replace(
        model, weights=initial_weights(model.tree, model.settings.width, 0)
    )
    trained_score, baseline_score = (
        encoded_df.filter(is_held_out)
        .select(F.sum(log10_probability(spark, candidate)))
        .first()[0]
        for candidate in (model, baseline_model)
    )
    assert 0.9 * baseline_score < trained_score < 0


def test_query_baseline_matches_brute_force(spark, small_sample):
    rows = sorted(
        read_table(spark, small_sample, "documents").select("doc_id", "text").collect()
    )
    held_out = [zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in rows]
    training_texts = [
        row.text for row, is_held_out in zip(rows, held_out) if not is_held_out
    ]
    actual = sorted(queries.document_likelihoods(spark, small_sample).collect())
    assert [row.held_out for row in actual] == held_out
    assert [row[2:6] for row in actual] == list(
        compute_unigram_baseline([row.text for row in rows], training_texts)
    )


def test_rare_words_scored_via_join_match_brute_force(spark):
    rows = make_edge_case_rows(3000)
    corpus_df = documents(spark, rows)
    counts = count_words(documents(spark, rows[:9]))
    word_stats = compute_word_stats(counts, n_common=3).alias("tally")
    scores_df = unigram_scores(corpus_df.select(*row_key(), word_stats), counts)
    scores_by_key = {row[:2]: row[2:] for row in scores_df.collect()}
    actual = [
        scores_by_key[key] for key in map(tuple, corpus_df.select(*row_key()).collect())
    ]
    assert actual == list(
        compute_unigram_baseline(
            [text for _, text in rows], [text for _, text in rows[:9]]
        )
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(2, "only held out")], []], ids=len
)
def test_scores_are_finite_for_edge_case_tables(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.document_likelihoods(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(-math.inf < row.score < 0 for row in actual)
