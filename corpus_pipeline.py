"""From raw documents to training tokens: filter by quality, deduplicate, decontaminate, encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER TARGET

The data folder contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes
the full output of the previous one and is materialized as Parquet before the next begins. The
filtering stages preserve all input columns, regardless of name. They drop rows with a null
``doc_id``, which cannot be evaluated, and return empty output for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.decontamination import find_leaks
from barloom.llm.jaccard_join import find_duplicate_components
from barloom.llm.quality import classify_quality
from barloom.llm.queries import encode_and_decode, compute_token_digests, trusted_ids
from barloom.llm.tables import load_table
from barloom.runtime.scratch import materialize_and_clean_up
from barloom.runtime.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with high perplexity under a model of trusted documents."""
    classified_df = classify_quality(docs, trusted_ids(spark, sf_dir))
    return _filter_by_doc_ids(docs, classified_df.filter("keep"), "left_semi")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each connected component of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 0.8 on five-word shingles. Documents with
    no words match nothing and are kept. Among rows sharing an ID, the text that sorts first is kept.
    """
    canonical_df = find_duplicate_components(docs).filter(
        F.col("doc_id") == F.col("component_id")
    )
    min_text_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    return (
        _filter_by_doc_ids(docs, canonical_df, "left_semi")
        .groupBy("doc_id")
        .agg(min_text_row)
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, along with any rows that share their IDs."""
    return _filter_by_doc_ids(
        docs, find_leaks(docs, load_table(spark, sf_dir, "benchmark")), "left_anti"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and token count, with digests of the IDs and the decoded text."""
    return compute_token_digests(encode_and_decode(docs), "token_ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding_and_decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _filter_by_doc_ids(docs: DataFrame, filter_df: DataFrame, how: str) -> DataFrame:
    ids = filter_df.select("doc_id")
    return docs.filter(docs["doc_id"].isNotNull()).join(
        ids, docs["doc_id"] == ids["doc_id"], how
    )


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder of the input tables")
    parser.add_argument("target", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.data).write.parquet(
        arguments.target
    )
