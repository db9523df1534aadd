"""Quality filtering by perplexity under a language model trained on trusted text.

Half of the trusted texts are eligible for training. The held-out ones calibrate a threshold for
each language from their perplexity quantiles. The rejection rate therefore tracks the amount of
low-quality text: a clean corpus loses almost nothing, unlike with a cutoff at a corpus quantile.

A group of exact or near duplicates counts as one text in both training and calibration. Otherwise
the model would memorise it from some members, and the rest would leak into the held-out set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import blocks
from barloom.llm.kneser_ney import fit_kneser_ney
from barloom.llm.min_hash import BANDS, compute_band_keys
from barloom.llm.tables import id_column, select_doc_texts, text_column
from barloom.runtime.frames import create_small_dataframe
from barloom.runtime.scratch import materialize, materialize_and_clean_up
from barloom.runtime.workers import Batches, Columns, map_batches

_STEPS_PER_DECADE = 1000
_MIN_TOLERANCE = log10(2)


@dataclass(frozen=True)
class QualitySettings:
    """Settings for model training and perplexity thresholds.

    Training uses at most ``max_training_docs`` distinct trusted texts and ``max_training_bytes``;
    all other steps cover every document. On a log scale, a language's threshold is ``margin`` times
    as far above its trusted median as its trusted ``quantile`` is. Short texts have more variance,
    so each is evaluated as if it had ``benefit_tokens`` extra tokens of median quality.

    Many low-perplexity texts would inflate that distance, so a long text's threshold is capped at
    twice the perplexity at the trusted ``ceiling_quantile``, which such texts can only lower.
    """

    order: int = 3
    max_training_docs: int = 20_000
    max_training_bytes: int = 16 * 2**20
    quantile: float = 0.9
    margin: float = 4.0
    benefit_tokens: int = 20
    min_calibration_docs: int = 10
    ceiling_quantile: float = 0.99


def classify_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return ``doc_id, lang, n_tokens, perplexity, max_perplexity, keep`` for each document.

    ``docs`` has ``doc_id, text, lang``; ``trusted`` has the ``doc_id`` of known good documents.
    Every text is scored in full. A document exactly at its threshold is kept.

    A null language is treated as a separate language. A language with too few trusted texts falls
    back to the median of all its documents and the median tolerance of the other languages. If no
    language has enough, no threshold applies. Null texts and texts without words are always
    rejected. Rows with a null id are dropped, rows sharing an id are scored as one document, other
    columns are ignored, and empty input returns no rows.
    """

    def score_and_classify() -> DataFrame:
        metadata = _build_doc_metadata(docs, trusted)
        sample = F.broadcast(_sample_training_docs(metadata, settings))
        texts = select_doc_texts(docs).withColumn("copy", F.xxhash64("text"))
        training = texts.join(sample, ["doc_id", "copy"], "left_semi").dropDuplicates(
            ["copy"]
        )
        model = fit_kneser_ney(training, settings.order)
        scores = model.score(docs, metadata.agg(F.sum("bytes")).first()[0] or 0)
        metadata_cols = "lang", "copy", "trusted", "original", "learnt"
        metadata_aggs = (F.min(name).alias(name) for name in metadata_cols)
        per_doc = (
            metadata.join(
                sample.select("copy", F.lit(True).alias("learnt")), "copy", "left"
            )
            .groupBy("doc_id")
            .agg(*metadata_aggs, F.count("*").alias("ends"))
        )
        log_perplexity = -F.col("score") / F.col("n_tokens")
        scored = materialize(
            per_doc.join(scores, "doc_id").withColumn("surprise", log_perplexity)
        )
        return _apply_thresholds(
            scored, _compute_language_thresholds(scored, settings), settings
        )

    return materialize_and_clean_up(docs.sparkSession, score_and_classify)


def _build_doc_metadata(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return ``doc_id, lang, bytes, trusted, original`` and the content hash ``copy``."""
    trusted_flags = trusted.select(id_column(), F.lit(True).alias("trusted")).distinct()
    schema = "doc_id bigint, lang string, copy bigint, bytes int, bands array<bigint>"
    hashed = docs.select(
        id_column(),
        F.col("lang").cast("string"),
        F.xxhash64(text_column()).alias("copy"),
        F.octet_length(text_column()).alias("bytes"),
        text_column(),
    ).filter(F.col("doc_id").isNotNull())

    def add_band_keys(batches: Batches) -> Iterator[Columns]:
        for block in blocks(batches):
            yield *block.drop_columns(["text"]).columns, list(
                compute_band_keys(block["text"])
            )

    def build_metadata() -> DataFrame:
        sketches = materialize(
            map_batches(hashed, add_band_keys, schema).join(
                trusted_flags, "doc_id", "left"
            )
        )
        return sketches.drop("bands").join(
            _drop_near_duplicates(sketches), ["doc_id", "copy"], "left"
        )

    return materialize_and_clean_up(docs.sparkSession, build_metadata)


def _drop_near_duplicates(sketches: DataFrame) -> DataFrame:
    """Deduplicate by keeping only the texts that rank first in all of their MinHash bands.

    Trusted texts rank ahead of others. Bands are only aggregated, so no task gets a whole group.
    """
    rank = F.struct(F.col("trusted").isNull().alias("untrusted"), "copy", "doc_id")
    return (
        sketches.select(F.posexplode("bands").alias("band", "key"), rank.alias("rank"))
        .groupBy("band", "key")
        .agg(F.min("rank").alias("first"))
        .groupBy("first.doc_id", "first.copy")
        .count()
        .filter(F.col("count") == BANDS)
        .select("doc_id", "copy", F.lit(True).alias("original"))
    )


def _sample_training_docs(metadata: DataFrame, settings: QualitySettings) -> DataFrame:
    """Sample ``copy, doc_id`` of deduplicated trusted texts by hash, up to the training limits."""
    eligible = metadata.filter(
        F.col("trusted") & (F.col("copy") % 2 == 0) & (F.col("bytes") > 0)
    )
    deduped = (
        eligible.filter("original").groupBy("copy").agg(F.min("doc_id"), F.max("bytes"))
    )
    sampled_rows = []
    remaining_bytes = settings.max_training_bytes
    for text_hash, doc_id, size in (
        deduped.orderBy("copy").limit(settings.max_training_docs).collect()
    ):
        if size <= remaining_bytes:
            sampled_rows.append((text_hash, doc_id))
            remaining_bytes -= size
    return create_small_dataframe(
        metadata.sparkSession, sampled_rows, "copy bigint, doc_id bigint"
    )


def _compute_language_thresholds(
    scored: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Return each ``language``'s ``median`` log10 perplexity, ``tolerance`` and ``upper`` quantile.

    Quantiles cover all deduplicated held-out texts, with values rounded up to steps of 0.001. Tasks
    therefore shuffle only a bounded histogram, and none has to sort a whole language.
    """
    held_out = (
        scored.filter(F.col("original") & F.col("learnt").isNull())
        .groupBy("lang", "copy")
        .agg(*(F.min(name).alias(name) for name in ("trusted", "surprise", "n_tokens")))
    )

    def quantile(value: Column, probability: float) -> Column:
        return (
            F.percentile(F.ceil(value * _STEPS_PER_DECADE), probability)
            / _STEPS_PER_DECADE
        )

    log_perplexity = F.col("surprise")
    is_trusted = F.col("trusted")
    is_calibrated = F.count("trusted") >= settings.min_calibration_docs
    median = F.when(is_calibrated, quantile(F.when(is_trusted, log_perplexity), 0.5))
    upper = F.when(
        is_calibrated,
        quantile(F.when(is_trusted, log_perplexity), settings.ceiling_quantile),
    )
    language_stats = materialize(
        held_out.groupBy(F.col("lang").alias("language")).agg(
            median.otherwise(quantile(log_perplexity, 0.5)).alias("median"),
            upper.alias("upper"),
        )
    )
    deviation = F.when(
        is_trusted,
        (log_perplexity - F.col("median")) / _length_tolerance_factor(settings),
    )
    spread = quantile(deviation, settings.quantile)
    tolerance = F.greatest(settings.margin * spread, F.lit(_MIN_TOLERANCE))
    thresholds = materialize(
        _join_on_language(held_out, language_stats)
        .groupBy("language", "median", "upper")
        .agg(F.when(is_calibrated, tolerance).alias("tolerance"))
    )
    capped_tolerance = F.least(
        "tolerance", F.col("upper") + _MIN_TOLERANCE - F.col("median")
    )
    fallback_tolerance = F.lit(thresholds.agg(F.median(capped_tolerance)).first()[0])
    return thresholds.withColumn(
        "tolerance", F.coalesce("tolerance", fallback_tolerance)
    )


def _length_tolerance_factor(settings: QualitySettings) -> Column:
    """Return the tolerance multiplier for a text's length, which approaches 1 for long texts."""
    return 1 + settings.benefit_tokens / F.col("n_tokens")


def _join_on_language(df: DataFrame, language_stats: DataFrame) -> DataFrame:
    return df.join(language_stats, F.col("lang").eqNullSafe(F.col("language")), "left")


def _apply_thresholds(
    scored: DataFrame, thresholds: DataFrame, settings: QualitySettings
) -> DataFrame:
    ceiling = F.col("upper") + _MIN_TOLERANCE * _length_tolerance_factor(settings)
    threshold = F.least(
        F.col("median") + F.col("tolerance") * _length_tolerance_factor(settings),
        ceiling,
    )
    is_within_threshold = F.coalesce(F.col("surprise") <= threshold, F.lit(True))
    return _join_on_language(scored, thresholds).select(
        "doc_id",
        "lang",
        "n_tokens",
        F.pow(10, "surprise").alias("perplexity"),
        F.pow(10, threshold).alias("max_perplexity"),
        (is_within_threshold & (F.col("n_tokens") > F.col("ends"))).alias("keep"),
    )
