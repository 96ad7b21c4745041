"""Queries that run each corpus operator on a full table with production settings.

Every query takes a session and the directory containing `documents`, `embeddings`, `labels` and
`benchmark`. Where an operator's output is large, the query reports its sizes and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.contamination import flag_contaminated
from millrace.llm.documents import KEY, in_fold, read_table, row_key
from millrace.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from millrace.llm.language_model import (
    fit_language_model,
    log10_probability,
    subword_ids,
)
from millrace.llm.mixing import MixConfig, mix_report
from millrace.llm.quality import fit_quality_model, score_quality
from millrace.llm.repeats import deduplicate_substrings
from millrace.llm.search import top_k
from millrace.llm.secrets import PATTERNS, scan_secrets
from millrace.llm.simhash import near_duplicate_groups
from millrace.llm.subwords import SubwordEncoder, tokenizer_path
from millrace.llm.token_files import digest_token_files, write_token_files
from millrace.llm.unigrams import count_words, compute_word_stats, unigram_scores
from millrace.session import new_work_folder, save_temporary

MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_repeats=3)
VOCABULARY = "byte_bpe_50k.json"
VOCABULARY_AS_RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2
MIN_QUALITY = 0.7


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are `held_out` from training for evaluation."""
    documents = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(documents, learn_languages(documents))
    return predictions.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes in spans of 50+ bytes duplicated from earlier documents, and hash the rest."""
    return deduplicate_substrings(
        read_table(spark, sf_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    documents = read_table(spark, sf_dir, "documents")
    groups = near_duplicate_groups(documents, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, excluding itself."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return top_k(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5, scale=256
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return mix_report(read_table(spark, sf_dir, "documents"), MIX_CONFIG)


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's location and checksum."""
    return export_tokens(read_table(spark, sf_dir, "documents"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for known patterns, plus all `spans`."""
    kinds = [pattern.kind for pattern in PATTERNS]

    def filter_by_kind(*target_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*target_kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the attention model and a unigram baseline.

    Both are trained on the corpus, except for the seventh that is `held_out`.
    """
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 7)
    word_counts = count_words(documents.filter(~held_out))
    encoder = SubwordEncoder(spark, tokenizer_path(VOCABULARY_AS_RANKS))
    token_ids = subword_ids(encoder).alias("ids")
    word_stats = compute_word_stats(word_counts).alias("tally")
    encoded = save_temporary(
        documents.select("doc_id", *row_key(), token_ids, word_stats)
    )
    model = fit_language_model(encoded.filter(~held_out), encoder.vocabulary_size)
    scores = encoded.select(
        "doc_id", *KEY, log10_probability(spark, model).alias("score")
    )
    return scores.join(unigram_scores(encoded, word_counts), KEY).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's quality score and class. A quarter of the labels are `held_out`."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    scores = score_quality(
        documents, fit_quality_model(documents, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of any benchmark item."""
    documents = read_table(spark, sf_dir, "documents")
    return flag_contaminated(documents, read_table(spark, sf_dir, "benchmark"))


def learn_languages(documents: DataFrame) -> LanguageFilters:
    """Fit language filters on the three quarters of `documents` that are not held out."""
    return fit_language_filters(documents.filter(~in_fold(2, 4)))


def export_tokens(documents: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files, by default to a new shared directory, and return per-record metadata."""
    spark = documents.sparkSession
    output_dir = output_dir or new_work_folder(spark)
    write_token_files(
        documents, output_dir, SubwordEncoder(spark, tokenizer_path(VOCABULARY)), END_ID
    )
    return digest_token_files(spark, output_dir)
