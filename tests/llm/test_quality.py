from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise
from math import log10

import pytest
from pyspark.sql import functions as F

from barloom.llm.kneser_ney import fit_kneser_ney
from barloom.llm.quality import QualitySettings, classify_quality
from barloom.runtime.frames import create_small_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import TextGenerator, make_documents, with_conflicting_columns

START, END, UNKNOWN = 0, 1, 2
SCHEMA = "doc_id bigint, text string, lang string"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of a modified Kneser-Ney language model."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.words = {word for text in texts for word in (text or "").split()} | {
            END,
            UNKNOWN,
        }
        counts = Counter(
            ngram for text in texts for ngram in self._grams((text or "").split())
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for size in range(order, 0, -1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[size] = [0] + [
                k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)
            ]
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            counts = lower_order_counts

    def _grams(self, words: list) -> list[tuple]:
        padded = [START] * (self.order - 1) + words + [END]
        return list(zip(*(padded[n:] for n in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / len(self.words)
        counts = self.followers.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def score(self, text: str | None) -> tuple[int, float]:
        pairs = pairwise([None, *(text or "").split()])
        ngrams = self._grams(
            [w if w in self.words and w != prev else UNKNOWN for prev, w in pairs]
        )
        return len(ngrams), sum(log10(self.probability(ngram)) for ngram in ngrams)


def test_scores_match_normalised_reference_model(spark):
    generator = TextGenerator(1)
    train_texts = [
        generator.text(generator.random.randint(1, 150)) for _ in range(80)
    ] + [None, ""]
    texts = [
        *train_texts[:5],
        generator.text(900),
        "Unseen words words kakaka",
        "",
        None,
    ]
    reference = ReferenceKneserNey(train_texts, 3)
    for context in [(START, START), (UNKNOWN, UNKNOWN), *list(reference.followers)[:3]]:
        total = sum(reference.probability((*context, word)) for word in reference.words)
        assert total == pytest.approx(1, 1e-12)
    model = fit_kneser_ney(make_documents(spark, enumerate(train_texts)), shards=4)
    # Overstate text_bytes so that each shard gets multiple replicas.
    scores = model.score(make_documents(spark, enumerate(texts)), text_bytes=2**29)
    assert_same_rows(
        collect_sorted_rows(scores),
        [(n, *reference.score(text)) for n, text in enumerate(texts)],
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    """Return verdicts by document kind. Only the "trusted" label is passed to the classifier."""
    small_vocab = TextGenerator(2, size=60)
    large_vocab = TextGenerator(3, "zu bi or nak el fo ty ap")
    languages = [(small_vocab, "a"), (large_vocab, None)]
    docs_by_kind = {
        "trusted": [(generator.text(200), lang) for generator, lang in languages * 70],
        "clean": [
            (generator.text(n), lang)
            for n in range(1, 300, 6)
            for generator, lang in languages
        ],
        "long": [(small_vocab.text(100_000), "a")],
        "shouting": [(small_vocab.text(80).upper(), "a") for _ in range(9)],
        "symbols": [(large_vocab.text(80).replace(" ", "$$ "), None) for _ in range(9)],
        "stutter": [(" ".join(w for w in small_vocab.words(8) for _ in range(20)), "a")]
        * 3,
        "blank": [(None, "a"), ("", None), (" \n", "a")],
        "unlabelled language": [
            (TextGenerator(n, "xi yo qu").text(100), "c") for n in range(12)
        ],
    }
    labelled_docs = [
        (kind, *row) for kind, rows in docs_by_kind.items() for row in rows
    ]
    rows = [
        (doc_id, text, lang) for doc_id, (_, text, lang) in enumerate(labelled_docs)
    ]
    docs = create_small_dataframe(
        spark, [*rows, rows[150], (None, "no id", "a")], SCHEMA
    )
    docs = with_conflicting_columns(docs, "keep", "copy", "perplexity", "trusted")
    trusted_df = create_small_dataframe(
        spark, [(n,) for n in [*range(140), 5, None, 10**9]], "doc_id bigint"
    )
    results = classify_quality(
        docs, trusted_df, QualitySettings(max_training_docs=60)
    ).collect()
    assert sorted(row.doc_id for row in results) == list(range(len(rows)))
    return {
        kind: [row for row in results if labelled_docs[row.doc_id][0] == kind]
        for kind in docs_by_kind
    }


@pytest.mark.parametrize("kind", ["trusted", "clean", "long", "unlabelled language"])
def test_keeps_high_quality_documents(verdicts, kind):
    assert all(row.keep for row in verdicts[kind])


@pytest.mark.parametrize("kind", ["shouting", "symbols", "stutter", "blank"])
def test_rejects_low_quality_documents(verdicts, kind):
    assert not any(row.keep for row in verdicts[kind])


def test_perplexity_threshold_is_per_language(verdicts):
    thresholds = {row.lang: row.max_perplexity for row in verdicts["trusted"]}
    assert thresholds[None] > 2 * thresholds["a"]


def classify_with_trusted_group(spark, extra_texts: list[str]) -> tuple[list, list]:
    """Add ``extra_texts`` to the trusted set and return the verdicts for good and junk texts."""
    generator = TextGenerator(4, size=60)
    good_texts = [generator.text(200) for _ in range(300)]
    # Generate synthetic junk by uppercasing otherwise good text.
    junk_texts = [generator.text(80).upper() for _ in range(20)]
    rows = [
        (doc_id, text, "a")
        for doc_id, text in enumerate([*junk_texts, *good_texts, *extra_texts])
    ]
    trusted_df = create_small_dataframe(
        spark, [(n,) for n in range(200, len(rows))], "doc_id bigint"
    )
    results = (
        classify_quality(create_small_dataframe(spark, rows, SCHEMA), trusted_df)
        .orderBy("doc_id")
        .collect()
    )
    assert len(results) == len(rows)
    return results[len(junk_texts) :], results[: len(junk_texts)]


def test_threshold_is_stable_when_a_third_of_rows_are_trusted_near_duplicates(spark):
    generator = TextGenerator(5, size=60)
    text = generator.text(200)
    baseline_rows, _ = classify_with_trusted_group(spark, [text])
    good_rows, junk_rows = classify_with_trusted_group(
        spark, [generator.edited(text, 1) for _ in range(160)]
    )
    assert all(row.keep for row in good_rows) and not any(row.keep for row in junk_rows)
    assert good_rows[0].max_perplexity == pytest.approx(
        baseline_rows[0].max_perplexity, 0.05
    )


def test_rejects_junk_with_many_distinct_low_perplexity_trusted_texts(spark):
    generator = TextGenerator(6, size=60)
    phrases = [generator.text(20) for _ in range(40)]
    low_perplexity_texts = [
        " ".join(generator.random.sample(phrases, 5)) for _ in range(300)
    ]
    good_rows, junk_rows = classify_with_trusted_group(spark, low_perplexity_texts)
    assert all(row.keep for row in good_rows) and not any(row.keep for row in junk_rows)


def test_rejects_only_blank_documents_when_trusted_set_is_empty(spark):
    docs = create_small_dataframe(
        spark, [(1, "some words", "a"), (2, None, None)], SCHEMA
    )
    empty_df = docs.filter(F.lit(False))
    assert collect_sorted_rows(classify_quality(docs, empty_df), "doc_id", "keep") == [
        (1, True),
        (2, False),
    ]
