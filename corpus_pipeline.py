"""Training data pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes the SparkSession, the previous stage's output documents and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm.decontamination import drop_contaminated
from tickframe.llm.mixing import mix_sources
from tickframe.llm.queries import (
    read_table,
    write_and_read_tokens,
    train_toxicity_model,
)
from tickframe.llm.simhash import drop_near_duplicates
from tickframe.llm.toxicity import drop_toxic
from tickframe.workspace import materialize


def without_abuse(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labeled documents and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. All texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their original ID."""
    return mix_sources(docs)


def as_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token IDs to a new dataset in the shared directory and read it back."""
    return write_and_read_tokens(docs)


STAGES = [
    ("toxicity", without_abuse),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("source_mixing", mixed_by_source),
    ("token_output", as_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing intermediate results to Parquet.

    Edge-case rows are handled as documented by each operator. An empty table produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, output_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return output_stage(spark, docs, sf_dir)
