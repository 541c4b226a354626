"""Schemas and readers for the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 4
) -> DataFrame:
    """Read a table as a file stream. Existing files arrive in about ``num_batches`` micro-batches."""
    file_cols = F.col("_metadata.file_path"), F.col("_metadata.file_size")
    file_sizes = read_table(spark, data_dir, name).select(*file_cols).distinct()
    total_bytes, max_bytes = file_sizes.agg(
        *(F.zeroifnull(f("file_size")) for f in (F.sum, F.max))
    ).first()
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.option(
        "maxBytesPerTrigger", total_bytes // num_batches + max(max_bytes, 1)
    )
    # The file stream source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used in training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
