"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash functions
and are interleaved, with one bit per language in every slot, so one probe returns a bitmask of all
languages that contain an n-gram. A text is assigned to the language with the most hits, after
correcting for each filter's false positive rate.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.hashing import ngram_hashes, padded_code_points
from millrace.llm.tasks import Batches, apply_text_udf, reduce_arrays, use_small_batches
from millrace.session import save_temporary

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SLOTS_PER_GRAM = 8
_SPACE = ord(" ")

# Use smaller slices than usual because intermediate arrays hold several values per character.
_SLICE_BYTES = 1 << 19

# One odd multiplier per Bloom filter probe.
_PROBE_MULTIPLIERS = np.array([0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bloom filters for `languages`, which are ordered by descending training data size.

    Language `i` uses bit `i % 8` of every slot in `planes[i // 8]`.
    """

    languages: tuple[str, ...]
    gram_lengths: tuple[int, ...]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        fill_ratios = [
            (self.planes[i // 8] >> i % 8 & 1).mean()
            for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** len(_PROBE_MULTIPLIERS)


def fit_language_filters(
    labelled: DataFrame,
    gram_lengths: Sequence[int] = (2, 4),
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.05,
) -> LanguageFilters:
    """Fit the filters on the full `text` of every row with a `lang` label.

    An n-gram is added to a language's filter if its relative frequency is at least `min_rate`, and
    at least `min_relative_rate` times its highest relative frequency in any language. The second
    threshold excludes quotations and mislabelled texts. The first bounds filter size regardless of
    corpus size: by default, 4 MB per eight languages. Raises `ValueError` if there are more than
    `MAX_LANGUAGES` languages.
    """
    use_small_batches(labelled.sparkSession)
    gram_lengths = tuple(gram_lengths)
    counts = save_temporary(
        labelled.select("lang", "text")
        .dropna()
        .mapInArrow(
            lambda batches: _count_ngrams(batches, gram_lengths),
            "lang string, gram int, n long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    by_size = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .orderBy(F.desc("total"), "lang")
    )
    totals = dict(by_size.take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if not totals:
        return LanguageFilters((), gram_lengths, np.zeros((0, 1), np.uint8))

    language_index = (F.array_position(F.lit(list(totals)), F.col("lang")) - 1).cast(
        "int"
    )
    rate = F.col("n") / F.get(F.lit(list(totals.values())), language_index)
    max_rate = F.max("rate").over(Window.partitionBy("gram"))
    frequent_grams = save_temporary(
        counts.select("gram", language_index.alias("language"), rate.alias("rate"))
        .filter(F.col("rate") >= min_rate)
        .withColumn("highest", max_rate)
        .filter(F.col("rate") >= min_relative_rate * F.col("highest"))
        .select("gram", "language")
    )
    return LanguageFilters(
        tuple(totals), gram_lengths, _build_filter_planes(frequent_grams, len(totals))
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each input row, using only its full text.

    The score, from 0 to 1, estimates the fraction of the text's n-grams that are frequent in the
    predicted language. Ties go to the language with more training data. Texts that are null or have
    no letters are `UNDETERMINED` with score 0, as are all texts if `filters` has no languages.
    """
    predictions = documents.select(
        "doc_id", _predict_language(documents, filters).alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def filter_by_language_score(
    documents: DataFrame, filters: LanguageFilters, min_score: float = 0.4
) -> DataFrame:
    """Keep rows that score at least `min_score` in a known language, preserving all columns."""
    prediction = _predict_language(documents, filters)
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(documents: DataFrame, filters: LanguageFilters) -> Column:
    if not filters.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    planes_bc = documents.sparkSession.sparkContext.broadcast(filters.planes)
    labels = [*filters.languages, UNDETERMINED]
    gram_lengths = filters.gram_lengths
    fp_rates = filters.false_positive_rates()

    def predict(texts: pa.Array) -> pa.Array:
        hits, n_grams = _count_ngram_hits(texts, planes_bc.value, gram_lengths)
        # Correct for false positives: a filter rejects absent n-grams at a rate of 1 - fp_rates.
        misses = (n_grams[:, None] - hits[:, : len(fp_rates)]) / (1 - fp_rates)
        hit_rate = 1 - misses.min(axis=1) / np.maximum(n_grams, 1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(has_letter, misses.argmin(axis=1), len(fp_rates))
        score = np.where(has_letter & (n_grams > 0), hit_rate.clip(0, 1), 0.0)
        return arrays.struct_array(
            lang_pred=pa.array(labels).take(label_indices), score=score
        )

    return apply_text_udf(predict, "lang_pred string, score double", _SLICE_BYTES)


def _count_ngram_hits(
    texts: pa.Array, planes: np.ndarray, gram_lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter hits per language and the total n-gram count for each text."""
    hits = np.zeros((len(texts), len(planes), 8), np.int64)
    n_grams = np.zeros(len(texts), np.int64)
    for grams, row_ids in ngram_hashes(*_normalize_code_points(texts), gram_lengths):
        slots = _hash_to_slots(grams, planes.shape[1])
        n_grams += np.bincount(row_ids, minlength=len(texts))
        for index, plane in enumerate(planes):
            masks = np.bitwise_and.reduce([plane.take(probe) for probe in slots])
            hits[:, index] += arrays.bit_counts(masks, row_ids, len(texts))
    return hits.reshape(len(texts), -1), n_grams


def _count_ngrams(
    batches: Batches, gram_lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for texts in arrays.text_slices(language_texts, _SLICE_BYTES):
                for grams, _ in ngram_hashes(
                    *_normalize_code_points(texts), gram_lengths
                ):
                    distinct, counts = np.unique(
                        grams.view(np.int32), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "gram": distinct,
                            "n": counts,
                        }
                    )


def _build_filter_planes(frequent_grams: DataFrame, n_languages: int) -> np.ndarray:
    max_grams = (
        frequent_grams.groupBy("language").count().agg(F.max("count")).first()[0] or 1
    )
    shape = (
        (n_languages + 7) // 8,
        1 << (_SLOTS_PER_GRAM * max_grams - 1).bit_length(),
    )

    def build_planes(batches: Batches) -> np.ndarray:
        planes = np.zeros(shape, np.uint8)
        for batch in batches:
            plane, bit = np.divmod(batch["language"].to_numpy(), 8)
            for probe in _hash_to_slots(
                batch["gram"].to_numpy().view(np.uint32), shape[1]
            ):
                np.bitwise_or.at(planes, (plane, probe), (1 << bit).astype(np.uint8))
        return planes

    return reduce_arrays(
        frequent_grams, build_planes, np.bitwise_or, np.zeros(shape, np.uint8)
    )


def _hash_to_slots(grams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    mixed = grams ^ grams >> 15
    return [
        mixed * multiplier >> 33 - n_slots.bit_length()
        for multiplier in _PROBE_MULTIPLIERS
    ]


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased letters and marks, with one space around each word, and their row ids."""
    code_points, lengths = padded_code_points(texts)
    char_map = np.full(int(code_points.max()) + 1, _SPACE, np.uint32)
    for code_point in [
        *range(min(128, len(char_map))),
        *np.unique(code_points[code_points >= 128]),
    ]:
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    normalized = char_map.take(code_points)
    keep_mask = normalized != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[arrays.lengths_to_offsets(lengths)[:-1]] = True
    return normalized[keep_mask], arrays.row_indices(lengths)[keep_mask]
