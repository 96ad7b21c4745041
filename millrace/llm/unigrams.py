"""A word unigram model with add-one smoothing, used as a baseline for document scoring.

Words are split on ASCII whitespace, with A-Z lowercased. Each text also has one end token,
represented by the empty string. The vocabulary grows with the corpus, so it stays in a DataFrame.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.documents import KEY
from millrace.llm.tasks import Batches, apply_text_udf, use_small_batches
from millrace.operators.records import union_by_name
from millrace.session import save_temporary

END = ""

_SLICE_BYTES = 10 << 20
_MAX_COMMON_WORD_BYTES = 64
_BANDS_PER_DOUBLING = 8


def count_words(documents: DataFrame) -> DataFrame:
    """Return each `word` in the corpus with its count `n`. Null text adds only an end token."""
    use_small_batches(documents.sparkSession)
    counts = documents.select("text").mapInArrow(_partial_counts, "word string, n long")
    return save_temporary(counts.groupBy("word").agg(F.sum("n").alias("n")))


def compute_word_stats(counts: DataFrame, n_common: int = 200_000) -> Column:
    """Summarize `text` for `unigram_scores`: sums over common words and a list of the rest.

    Up to `n_common` frequent short words are broadcast, which removes the hot keys from the join
    used for all other words. This does not affect the scores.
    """
    common_words = counts.sparkSession.sparkContext.broadcast(
        _common_words(counts, n_common)
    )
    schema = "n_words long, n_known long, log_counts double, others array<string>"
    return apply_text_udf(
        lambda texts: _compute_batch_word_stats(texts, common_words.value),
        schema,
        _SLICE_BYTES,
    )


def unigram_scores(word_stats: DataFrame, counts: DataFrame) -> DataFrame:
    """Return `n_tokens`, `n_known`, `train_tokens` and the log10 `base_score` per distinct `KEY`.

    `word_stats` must contain `KEY` and a `tally` column from `compute_word_stats`. It is read
    twice, so materialize it first. A token with count c in `counts` has probability
    (c + 1) / (N + V + 1), where N is the total token count and V is the vocabulary size.
    """
    word, n = F.col("word"), F.col("n")
    totals = counts.agg(F.sum(n), F.count("*"), F.sum(F.when(word == END, n))).first()
    n_train_tokens, vocab_size, n_end_tokens = (total or 0 for total in totals)
    doc_stats = word_stats.select(*KEY, "tally.*")
    rare_word_stats = (
        doc_stats.select(*KEY, F.explode("others").alias("word"))
        .join(counts, "word")
        .select(*KEY, F.lit(1).alias("n_known"), F.log10(n + 1).alias("log_counts"))
    )

    def mean_over_duplicates(col_name: str) -> Column:
        return F.sum(col_name) / F.count("n_words")

    n_tokens = mean_over_duplicates("n_words").cast("long") + 1
    log_counts = mean_over_duplicates("log_counts") + math.log10(n_end_tokens + 1)
    return (
        union_by_name(doc_stats.drop("others"), rare_word_stats)
        .groupBy(*KEY)
        .agg(
            n_tokens.alias("n_tokens"),
            (
                mean_over_duplicates("n_known").cast("long") + int(n_end_tokens > 0)
            ).alias("n_known"),
            F.lit(n_train_tokens).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * math.log10(n_train_tokens + vocab_size + 1)).alias(
                "base_score"
            ),
        )
    )


def _common_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return at most `limit` short words from the top bins of a log-count histogram."""
    short_words = counts.filter(F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    count_bin = F.floor(_BANDS_PER_DOUBLING * F.log2("n"))
    for bin_index, n_words in sorted(
        short_words.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (limit := limit - n_words) < 0:
            return short_words.filter(count_bin > bin_index).toArrow()
    return short_words.toArrow()


def _partial_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"word": [END], "n": [len(batch)]})
        for texts in arrays.text_slices(batch["text"], _SLICE_BYTES):
            words, _ = arrays.split_words(pc.ascii_lower(texts))
            yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])


def _compute_batch_word_stats(texts: pa.Array, common_words: pa.Table) -> pa.Array:
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    indices = (
        pc.index_in(words, common_words["word"]).fill_null(len(common_words)).to_numpy()
    )
    log_counts = np.append(np.log10(common_words["n"].to_numpy() + 1), 0)
    is_rare = indices == len(common_words)
    n_words = np.diff(offsets)
    n_rare = arrays.row_sums(is_rare, offsets, np.int64)
    return arrays.struct_array(
        n_words=n_words,
        n_known=n_words - n_rare,
        log_counts=arrays.row_sums(log_counts[indices], offsets),
        others=arrays.list_array(
            words.filter(is_rare), arrays.lengths_to_offsets(n_rare)
        ),
    )
