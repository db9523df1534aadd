from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pytest

from barloom.llm.katz import fit_katz, load_katz
from barloom.llm.katz_tables import good_turing_discounts
from barloom.llm.vocabulary import Vocabulary
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    TextGenerator,
    make_documents,
    with_conflicting_columns,
    split_words,
)

START, END, UNSEEN = 0, 1, 2


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self._tokens(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.spectra = defaultdict(Counter)
        for context, next_word_counts in self.followers.items():
            self.spectra[len(context)].update(next_word_counts.values())
        self.probability = cache(self._probability)

    def score(self, text: str | None) -> float:
        return sum(log10(self.probability(*token)) for token in self._tokens(text))

    def _tokens(self, text: str | None) -> list[tuple[tuple, object]]:
        padded = [START] * (self.order - 1) + split_words(text) + [END]
        return [
            (ngram[:-1], ngram[-1])
            for ngram in zip(*(padded[n:] for n in range(self.order)))
        ]

    def _discounted(self, count: int, n: Counter) -> float:
        if count > 5:
            return count
        if n[1] > 6 * n[6]:
            correction = 6 * n[6] / n[1]
            ratio = ((count + 1) * n[count + 1] / n[count] / count - correction) / (
                1 - correction
            )
            if 0 < ratio < 1:
                return ratio * count
        return count - 0.5

    def _probability(self, context: tuple, word: object) -> float:
        counts = self.followers.get(context)
        if not counts:
            return self.probability(context[1:], word)
        discounted_counts = {
            w: self._discounted(c, self.spectra[len(context)])
            for w, c in counts.items()
        }
        total = counts.total() + (min(counts.values()) > 5)
        if word in counts:
            return discounted_counts[word] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / total
        if not context:
            return backoff_mass
        normalizer = 1 - sum(
            self.probability(context[1:], seen_word) for seen_word in counts
        )
        return backoff_mass / normalizer * self.probability(context[1:], word)


def make_training_texts() -> list[str | None]:
    generator = TextGenerator(1, size=300)
    texts = [generator.text(generator.random.randint(1, 80)) for _ in range(40)]
    return [
        *texts,
        texts[0],
        None,
        "",
        "Very\tCommon\nPAIR " * 400,
        *["same old text"] * 9,
    ]


@pytest.mark.parametrize(("order", "passes"), [(1, 1), (3, 2), (4, 1)])
def test_saved_model_scores_match_reference(spark, tmp_path, order, passes):
    training_texts = make_training_texts()
    held_out_texts = [
        TextGenerator(2).text(60),
        "very common UNSEEN pair",
        "É é",
        "same old old text",
        " \n",
    ]
    texts = [*training_texts, *held_out_texts, TextGenerator(3).text(20_000)]
    # Leave most words unranked so that they are encoded as hashes.
    vocabulary = Vocabulary.of(
        make_documents(spark, enumerate(training_texts)), max_ranked=40
    )
    model = fit_katz(
        vocabulary.encode(make_documents(spark, enumerate(training_texts))),
        order,
        400,
        passes,
    )
    model.save(str(tmp_path))
    model = load_katz(spark, str(tmp_path))
    docs_df = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "score", "shard", "tokens"
    )
    reference = ReferenceKatz(training_texts, order)
    assert_same_rows(
        collect_sorted_rows(model.score(model.vocabulary.encode(docs_df))),
        [(doc_id, reference.score(text)) for doc_id, text in enumerate(texts)],
    )


def test_reference_model_distributions_sum_to_one():
    model = ReferenceKatz(make_training_texts(), 3)
    words = [*model.followers[()], UNSEEN]
    for context in [
        (),
        ("very",),
        ("same", "old"),
        (START, START),
        *list(model.followers)[:40],
    ]:
        assert sum(model.probability(context, word) for word in words) == pytest.approx(
            1, 1e-12
        )


def test_total_good_turing_discount_equals_singleton_count():
    count_of_counts = np.array([1000.0, 300, 140, 80, 52, 36])
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx((1 - 0.6) / (1 - 0.216))
    assert discounts[1:] @ count_of_counts == pytest.approx(1000)


def test_unigram_scores_count_rare_and_unknown_words_and_aggregate_by_doc_id(spark):
    vocabulary = Vocabulary.of(
        make_documents(spark, [(1, "a A a a b"), (2, None)]), max_ranked=2
    )
    assert (vocabulary.n_tokens, vocabulary.n_distinct) == (7, 3)
    docs_df = make_documents(spark, [(-1, "a b c"), (2, ""), (2, None), (None, "a")])
    a, b, unknown, end = (log10((count + 0.5) / 9) for count in (4, 1, 0, 2))
    assert_same_rows(
        collect_sorted_rows(vocabulary.encode(docs_df).unigram_scores()),
        [(-1, 4, 3, a + b + unknown + end), (2, 2, 2, 2 * end)],
    )


def test_handles_empty_input(spark):
    vocabulary = Vocabulary.of(make_documents(spark, []))
    empty_corpus = vocabulary.encode(make_documents(spark, []))
    model = fit_katz(empty_corpus, order=2, passes=1)
    assert (
        collect_sorted_rows(model.score(empty_corpus))
        == collect_sorted_rows(empty_corpus.unigram_scores())
        == []
    )
    assert collect_sorted_rows(
        model.score(vocabulary.encode(make_documents(spark, [(1, "a b")])))
    ) == [(1, 0.0)]
