"""Tests for language models against a Kneser-Ney reference, and for their predictions on unseen texts."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from binderlake.llm.language import (
    ORDER,
    LanguageModels,
    identify_language,
    train_language_models,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    collect_checked_rows,
    table,
)
from tests.support import assert_same_rows

SYLLABLES = {
    "north": "ka lo mi tu ser né ga ri bo fun dal es",
    "south": "ka lo ach ung sch ei ver zu",
    "east": "да не ко",
}
LABELLED = [
    (lang, prose(seed, 60, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(60)
]
SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def models(spark) -> LanguageModels:
    invalid_rows = [(None, "unlabelled"), ("mute", "123"), ("mute", None)]
    return train_language_models(table(spark, SCHEMA, LABELLED + invalid_rows))


def reference_cross_entropy(training_texts: list[str], text: str) -> float:
    def extract_ngrams(line: str) -> list[str]:
        padded = f"\0\0 {line} "
        return [
            padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)
        ]

    counts_by_order = [
        Counter(ngram for line in training_texts for ngram in extract_ngrams(line))
    ]
    while len(counts_by_order) < ORDER:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    bits = 0.0
    for ngram in extract_ngrams(text):
        probability = 2.0**-16
        for order, counts in enumerate(counts_by_order, 1):
            n1, n2 = (
                1 + list(counts.values()).count(frequency) for frequency in (1, 2)
            )
            discount = n1 / (n1 + 2 * n2)
            if successor_counts := [
                count
                for other, count in counts.items()
                if other[:-1] == ngram[-order:-1]
            ]:
                discounted_count = max(counts[ngram[-order:]] - discount, 0)
                probability = (
                    discounted_count + discount * len(successor_counts) * probability
                ) / sum(successor_counts)
        bits -= math.log2(probability)
    return bits / len(extract_ngrams(text))


def test_cross_entropy_matches_interpolated_kneser_ney(spark, models):
    text = f"{prose('unseen', 12)} kalq"
    (row,) = collect_checked_rows(
        identify_language(
            documents(spark, [(1, f"  {text.upper().replace(' ', ', 1 ')}")]), models
        )
    )
    training_texts = [line for lang, line in LABELLED if lang == "north"]
    assert row["cross_entropy"] == pytest.approx(
        reference_cross_entropy(training_texts, text), rel=1e-5
    )


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, models):
    known = [
        (lang, prose(seed, 15, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(100, 150)
    ]
    unknown = [(None, prose(seed, 15, "wy xq zhi pph")) for seed in range(20)]
    for row in collect_checked_rows(
        identify_language(table(spark, SCHEMA, known + unknown), models)
    ):
        assert row["lang_pred"] in SYLLABLES and row["rejected"] == (
            row["lang"] is None
        )
        assert row["lang"] is None or (
            row["lang_pred"] == row["lang"] and 0.99 < row["score"] <= 1
        )
        assert row["rejected"] == (row["score"] < 0.5)


def test_rejects_unknown_language_with_same_alphabet(spark):
    # Synthetic languages. The unknown one shares most syllables with the known one and adds no new letters.
    trained_models = train_language_models(
        table(spark, SCHEMA, [("north", prose(seed, 60)) for seed in range(600)])
    )
    known = [("north", prose(seed, 30)) for seed in range(1_000, 1_200)]
    unknown = [
        (None, prose(seed, 300, "ka lo mi tu ser né ga ri bo fun dal sem"))
        for seed in range(20)
    ]
    actual = collect_checked_rows(
        identify_language(table(spark, SCHEMA, known + unknown), trained_models)
    )
    assert [row["rejected"] for row in actual] == [
        row["lang"] is None for row in actual
    ]


def test_duplicate_texts_do_not_count_toward_calibration(spark):
    trained_models = train_language_models(
        table(spark, SCHEMA, [("north", prose(seed, 60)) for seed in range(20)] * 40)
    )
    assert trained_models.limits["north"] == pytest.approx(
        math.log2(len(set(SYLLABLES["north"])))
    )


def test_calibration_uses_out_of_fold_cross_entropy(spark):
    training_df = table(
        spark, SCHEMA, [("north", prose(seed, 5)) for seed in range(36)]
    )
    folds = training_df.selectExpr("pmod(xxhash64(text), 10)", "text").collect()
    entropies = [
        reference_cross_entropy(
            [other for other_fold, other in folds if other_fold != fold], text
        )
        for fold, text in folds
    ]
    assert train_language_models(training_df).limits == {
        "north": pytest.approx(max(entropies) + 0.5, rel=1e-5)
    }


def test_handles_empty_input_and_edge_cases(spark, models):
    assert collect_checked_rows(identify_language(documents(spark, []), models)) == []
    actual = collect_checked_rows(
        identify_language(
            documents(spark, make_edge_case_rows(0)).withColumn("score", lit("old")),
            models,
        )
    )
    assert len(actual) == len(make_edge_case_rows(0))
    for row in actual:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in SYLLABLES
            if has_letter
            else (row["lang_pred"], row["score"]) == ("und", 0)
        )


def test_predicts_first_language_on_tie_and_undetermined_without_models(spark, models):
    df = documents(spark, [(1, "kalo")])
    identical_models = spark.sparkContext.broadcast(models.shards[0].value[1:2] * 2)
    (tied,) = collect_checked_rows(
        identify_language(
            df, LanguageModels(dict.fromkeys("ab", math.inf), [identical_models])
        )
    )
    (undetermined,) = collect_checked_rows(
        identify_language(df, train_language_models(table(spark, SCHEMA, [])))
    )
    assert (
        tied["lang_pred"],
        tied["score"],
        undetermined["lang_pred"],
        undetermined["rejected"],
    ) == ("a", 0.5, "und", False)


def test_sharding_preserves_ngrams_and_predictions(spark, models):
    training_df = table(spark, SCHEMA, LABELLED)
    sharded = train_language_models(training_df, shard_ngrams=600)
    sizes = [
        sum(len(model.shares[-1].hashes) for model in shard.value)
        for shard in (*models.shards, *sharded.shards)
    ]
    assert len(sharded.shards) > 2 and sum(sizes[1:]) == sizes[0] > 2 * max(sizes[1:])
    assert sharded.limits == pytest.approx(models.limits)
    df = documents(spark, make_edge_case_rows(0) + [(99, LABELLED[-1][1])])
    columns = ("doc_id", "lang_pred", "cross_entropy")
    assert_same_rows(
        *(
            identify_language(df, model_set).select(*columns, "rejected")
            for model_set in (sharded, models)
        )
    )
