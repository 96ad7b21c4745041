"""Pipeline that converts raw documents into training-ready token files.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
corpus tables. All stages except the last return rows of `documents` unmodified, including any
extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.contamination import drop_contaminated
from millrace.llm.documents import read_table
from millrace.llm.language import filter_by_language_score
from millrace.llm.mixing import mix_documents
from millrace.llm.queries import MIX_CONFIG, export_tokens, learn_languages
from millrace.llm.simhash import drop_near_duplicates
from millrace.session import save_temporary

# Spark config key for the token output directory, which should be a new path. If unset, token
# files are written to a subdirectory of the session's shared directory.
TOKEN_FOLDER_SETTING = "spark.millrace.tokenFolder"


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in `lang`."""
    return filter_by_language_score(docs, learn_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_documents(docs, MIX_CONFIG)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write one token record per row and return each record's location, length and checksum."""
    return export_tokens(docs, spark.conf.get(TOKEN_FOLDER_SETTING, None))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_temporary(stage(spark, docs, sf_dir))
    return docs
