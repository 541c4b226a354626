"""Predefined queries that run the corpus operators on the full tables in a data directory."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.bpe import Tokenizer, read_ranks
from candleflow.llm.exact_dedup import find_duplicate_groups
from candleflow.llm.extraction import extract_main_text
from candleflow.llm.filter_audit import FilterAudit
from candleflow.llm.identifiers import IDENTIFIER_KINDS
from candleflow.llm.infilling import fill_in_middle, restore_original_text
from candleflow.llm.jaccard import find_similarity_groups
from candleflow.llm.licence_notices import SHORT_NOTICES
from candleflow.llm.licences import scan_licences
from candleflow.llm.mixing import assign_cyclic_weights, plan_mix
from candleflow.llm.neighbours import build_index, find_nearest_neighbours
from candleflow.llm.quality import fit_quality_model, score_quality
from candleflow.llm.sanitise import sanitise
from candleflow.llm.tables import (
    is_held_out,
    read_table,
    stream_table,
    read_training_labels,
)
from candleflow.llm.toxicity import fit_chain, build_labelled_examples, score_toxicity
from candleflow.runtime import new_work_folder


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""

    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        id_arrays = (row.values.to_numpy().astype("<u4") for row in token_ids)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in id_arrays], pa.string()
        )

    tokenizer = Tokenizer(spark, read_ranks())
    return tokenizer.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        F.arrow_udf(hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linked by shingle similarity of at least 0.75."""
    return find_similarity_groups(read_table(spark, data_dir, "documents"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences. The ``base`` columns cover only notices naming a licence."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(SHORT_NOTICES)
    )
    scanned = scan_licences(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.concat_ws(",", F.sort_array(F.array_distinct("base.label"))).alias(
            "base_labels"
        ),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity per category with a classifier chain trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    chain = fit_chain(
        build_labelled_examples(docs, read_training_labels(spark, data_dir)), kinds=4
    )
    return score_toxicity(docs, chain).withColumn("held_out", is_held_out())


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans. ``base_sha256`` hashes the direct identifier spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
            ),
        )

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and digests of the output and restored text."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_original_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five filters removes per language, for every filter ordering."""
    audit = FilterAudit(spark, new_work_folder(spark, "filter-audit"))
    audit.update(
        stream_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
        expected_docs=read_table(spark, data_dir, "documents").count(),
    )
    return audit.report()


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0)
    )
