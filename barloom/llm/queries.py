"""Named queries: each applies one operator, with its production settings, to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.bpe import encode_documents
from barloom.llm.chat_layouts import extract_canonical_turns
from barloom.llm.chat_template import format_chats, parse_formatted_chats
from barloom.llm.decontamination import flag_leaks
from barloom.llm.jaccard_join import find_duplicate_components
from barloom.llm.katz import fit_katz
from barloom.llm.main_text import extract_main_text
from barloom.llm.multi_index import build_index
from barloom.llm.parity_sketch import SimilarityRule
from barloom.llm.quality import classify_quality
from barloom.llm.tables import load_table
from barloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from barloom.llm.vocabulary import Vocabulary
from barloom.llm.warc_normaliser import fetch_records, normalise_archives, read_index
from barloom.llm.warc_writer import page_id_in, write_archives
from barloom.runtime.scratch import (
    materialize_and_clean_up,
    scratch_folder,
    scratch_scope,
)

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each whose id is divisible by 100."""
    vectors = load_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(F.col("vec_id") % 100 == 0))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and read each record back by its offset."""
    seekable_dir = scratch_folder(spark, "seekable-archives")
    with scratch_scope():
        pages = load_table(spark, data_dir, "pages")
        archives = write_archives(pages, scratch_folder(spark, "archives"))
        if (
            failure := normalise_archives(archives, seekable_dir)
            .dropna(subset="error")
            .first()
        ):
            raise OSError(
                f"{failure.source} did not survive its writing: {failure.error}"
            )
    is_response = F.col("record_type") == "response"
    declared_digest = F.substring_index("declared_digest", ":", -1)
    size = F.when(is_response, F.length("payload")).otherwise(F.col("declared_bytes"))
    digest = F.when(is_response, _sha256("payload")).otherwise(declared_digest)
    return fetch_records(read_index(spark, seekable_dir)).select(
        page_id_in("record_id").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        page_id_in("refers_to").alias("refers_to"),
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz trigram model and a unigram baseline fit on an 80% split."""
    docs = load_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1

    def compute_scores() -> DataFrame:
        vocabulary = Vocabulary.of(docs.filter(~is_held_out))
        train_corpus = vocabulary.encode(docs.filter(~is_held_out))
        model = fit_katz(train_corpus)
        full_corpus = train_corpus.union(vocabulary.encode(docs.filter(is_held_out)))
        return (
            model.score(full_corpus)
            .join(full_corpus.unigram_scores(), "doc_id")
            .select(
                "doc_id",
                is_held_out.alias("held_out"),
                "n_tokens",
                "n_known",
                F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
                "base_score",
                "score",
            )
        )

    return materialize_and_clean_up(spark, compute_scores)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by at least 85% Jaccard similarity of four-word shingles."""
    docs = load_table(spark, data_dir, "documents")
    return find_duplicate_components(docs, SimilarityRule(shingle_words=4, percent=85))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return the token count and digests of both forms."""
    return compute_token_digests(
        encode_and_decode(load_table(spark, data_dir, "documents"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return flag_leaks(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document by its perplexity under a model trained on trusted documents."""
    return classify_quality(
        load_table(spark, data_dir, "documents"), trusted_ids(spark, data_dir)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL. URLs that match no rule are allowed."""
    return classify_urls(load_table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(load_table(spark, data_dir, "pages"))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    labels = load_table(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode documents, returning ``doc_id, token_ids, text``.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_documents(docs, path, read_back=True)


def compute_token_digests(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return digests for comparing tokenizer outputs, followed by ``extra_cols``."""
    token_ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(token_ids_str).alias("ids_sha256"),
        _sha256("text").alias("decoded_sha256"),
        *extra_cols,
    )


def compute_chat_digests(records: DataFrame) -> DataFrame:
    """Format ``conv_id, record`` rows of any known layout, parse them back and hash the result."""
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parse_formatted_chats(format_chats(extract_canonical_turns(records))).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        _sha256("loss_text").alias("loss_sha256"),
        "formatted_chars",
    )


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
