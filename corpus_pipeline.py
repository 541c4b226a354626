"""Pipeline from raw documents to token IDs: filter, deduplicate, mix and encode.

Each stage consumes the full output of the previous one. All stages but the last preserve their
input columns, regardless of name, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from candleflow.llm.bpe import Tokenizer, read_ranks
from candleflow.llm.exact_dedup import drop_exact_duplicates
from candleflow.llm.jaccard import drop_near_duplicates
from candleflow.llm.mixing import assign_cyclic_weights, sample_mix
from candleflow.llm.quality import drop_low_quality, fit_quality_model
from candleflow.llm.tables import read_table, read_training_labels
from candleflow.runtime import scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts, using a model fit on the labels in ``sf_dir``.

    Long texts are scored without truncation. Duplicate rows are all kept or all dropped.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    return drop_low_quality(
        docs, fit_quality_model(training_docs, read_training_labels(spark, sf_dir))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest ID. Null counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster. All empty texts are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows so that the sources (null last) have weights 1, 2, 3, ...

    Empty texts are dropped, duplicate rows count separately, and long texts are never truncated.
    """
    return sample_mix(docs, assign_cyclic_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row. Null texts have no tokens.

    Duplicate rows are each encoded, and long texts are not truncated.
    """
    return Tokenizer(spark, read_ranks()).encode(docs)


STAGES = [
    ("filter_quality", filter_quality),
    ("remove_copies", remove_copies),
    ("remove_near_copies", remove_near_copies),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each result going through shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs
