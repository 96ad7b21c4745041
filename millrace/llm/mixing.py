"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

Each source is repeated in full as many times as fits its target. To fill the remainder, documents
whose deterministic hash is below the source's threshold get one extra copy. The threshold comes
from a histogram of word counts by hash prefix, in which only the bucket that exhausts the budget is
refined with more bits. Documents are never sorted or shuffled. Samples are nested: a larger budget
selects a superset of what a smaller one does.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.scan import running_sum, scan
from millrace.operators.skew import salted_lookup_join
from millrace.session import save_temporary

# Per-source lookup tables are broadcast up to about this size. Larger ones use a salted join.
MAX_BROADCAST_BYTES = 16 << 20

_BYTES_PER_SOURCE = 100
_HASH_BITS = 60
_BUCKET_BITS = 12
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Data mixture settings. `weights` are assigned round-robin to sources by name, nulls last.

    The total target, `budget` times the corpus word count, is allocated by weight. Each source is
    capped at `max_repeats` times its own word count, and the excess is redistributed to the others.
    """

    weights: Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights, default=0) <= 0 or self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "weights and max_repeats must be positive, and budget not negative"
            )


def mix_report(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `copies` per input row.

    Sizes are in words. Documents are never split, so a source misses its target by at most half a
    document. Null text has zero words, and null is treated as its own source. Rows with the same id
    and text are counted separately but get the same number of copies. Results are deterministic
    regardless of input partitioning.
    """
    doc_sizes = save_temporary(
        documents.select("doc_id", _word_count(), *_sampling_keys(config))
    )
    return _with_copy_counts(doc_sizes, doc_sizes, config).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row by its `copies` count in `mix_report`, preserving all input columns."""
    doc_sizes = save_temporary(documents.select(_word_count(), *_sampling_keys(config)))
    keyed = documents.select(F.struct("*").alias("row"), *_sampling_keys(config))
    copies = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return (
        _with_copy_counts(keyed, doc_sizes, config)
        .select("row", F.explode(copies))
        .select("row.*")
    )


def _word_count() -> Column:
    return (
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
        .cast("long")
        .alias("size")
    )


def _sampling_keys(config: MixConfig) -> list[Column]:
    """Return a non-null source key that preserves source order, and the document hash."""
    source_key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    return [
        source_key.alias("source_key"),
        F.shiftrightunsigned(doc_hash, 64 - _HASH_BITS).alias("hash"),
    ]


def _with_copy_counts(
    df: DataFrame, doc_sizes: DataFrame, config: MixConfig
) -> DataFrame:
    sources = save_temporary(
        doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    n_bytes = sources.agg(
        F.sum(F.octet_length("source_key") + _BYTES_PER_SOURCE)
    ).first()[0]
    can_broadcast = (n_bytes or 0) <= MAX_BROADCAST_BYTES

    target = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    quotas = _compute_source_targets(sources, config).withColumns(
        {
            "passes": F.call_function("div", target, source_size),
            "budget": target % source_size,
        }
    )
    plan = quotas.join(
        _compute_hash_thresholds(doc_sizes, quotas, can_broadcast), "source_key", "left"
    )
    extra_copy = F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    return _join_by_source(df, plan, can_broadcast).withColumn(
        "copies", F.col("passes") + extra_copy
    )


def _join_by_source(
    df: DataFrame, source_lookup: DataFrame, can_broadcast: bool
) -> DataFrame:
    if can_broadcast:
        return df.join(F.broadcast(source_lookup), "source_key", "left")
    return salted_lookup_join(df, source_lookup, ["source_key"])


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target` as min(weight * scale, cap) by water-filling.

    Sources reach their caps in order of cap-to-weight ratio. Assuming any prefix of that order is
    capped gives a lower bound on the shared scale, so the true scale is the largest such bound.
    """
    single_group = sources.withColumn("corpus", F.lit("all"))
    numbered = scan(
        single_group, ["corpus"], ["source_key"], number=running_sum(F.lit(1))
    )
    weight_index = ((F.col("number") - 1) % len(config.weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in config.weights]), weight_index)
    cap = F.col("source_size") * config.max_repeats
    weighted = save_temporary(
        numbered.withColumns({"weight": weight, "cap": cap, "capped_at": cap / weight})
    )
    running_sums = {
        "capped_words": running_sum(F.col("cap")).exclusive(),
        "open_weight": running_sum(F.col("weight")).backward(),
    }
    word_budget = config.budget * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    candidate_scale = (word_budget - F.coalesce("capped_words", F.lit(0))) / F.col(
        "open_weight"
    )
    cumulative = scan(weighted, ["corpus"], ["capped_at", "number"], **running_sums)
    scale = cumulative.agg(F.max(candidate_scale)).first()[0] or 0.0
    target = F.least(F.col("cap").cast("double"), scale * F.col("weight"))
    return weighted.select("source_key", "source_size", target.alias("target"))


def _compute_hash_thresholds(
    doc_sizes: DataFrame, quotas: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Find the exclusive hash threshold that samples closest to each source's word `budget`."""
    boundaries = quotas.filter(F.col("budget") > 0).withColumn("prefix", F.lit(0))
    bucket_window = Window.partitionBy("source_key").orderBy("prefix")
    for suffix_bits in reversed(range(0, _HASH_BITS, _BUCKET_BITS)):
        matches_prefix = F.shiftright("hash", suffix_bits + _BUCKET_BITS) == F.col(
            "prefix"
        )
        histogram = (
            _join_by_source(
                doc_sizes,
                boundaries.select("source_key", "budget", "prefix"),
                can_broadcast,
            )
            .filter(matches_prefix & (F.col("size") > 0))
            .groupBy(
                "source_key",
                "budget",
                F.shiftright("hash", suffix_bits).alias("prefix"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("hash").alias("low"),
                F.max("hash").alias("high"),
            )
        )
        preceding_words = F.sum("words").over(bucket_window) - F.col("words")
        boundaries = save_temporary(
            histogram.withColumn("budget", F.col("budget") - preceding_words).filter(
                F.col("budget").between(0, F.col("words") - 1)
            )
        )
        if boundaries.filter(F.col("low") < F.col("high")).isEmpty():
            break
    include_boundary = (2 * F.col("budget") >= F.col("words")).cast("long")
    return boundaries.select(
        "source_key", (F.col("low") + include_boundary).alias("threshold")
    )
