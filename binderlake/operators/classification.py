"""Bernoulli naive Bayes over the keyword terms in a text, for any vocabulary size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    lit,
    log,
    log1p,
    rint,
    struct,
    when,
)

from binderlake.functions.text import fill_default
from binderlake.operators.joins import lookup_join
from binderlake.operators.keywords import explode_terms_with_total
from binderlake.sources.scratch import materialize

# Log odds are summed in fixed point so that identical texts get the same score regardless of summation order.
_FIXED_POINT_UNIT = 2.0**-32


def naive_bayes(examples: DataFrame, label: Column, vocabulary_size: int) -> DataFrame:
    """Replace the array column ``terms`` of distinct ``examples`` with a ``prediction`` of ``label``.

    The label should have low cardinality. Rows with a null label are excluded from training. The model is a
    table of counts per term, with Laplace smoothing, that is joined to each row's terms. If there are no
    labelled rows, the prediction is null.
    """
    key_columns = [column for column in examples.columns if column != "terms"]
    occurrences = examples.select(
        *key_columns, label.alias("label"), explode_terms_with_total("terms")
    )
    class_sizes = dict(
        examples.groupBy(label.alias("label")).count().dropna().collect()
    )
    if not class_sizes:
        return examples.select(
            *key_columns, lit(None).cast("string").alias("prediction")
        )
    counts_by_label = array(
        *(count_if(col("label") == name) for name in class_sizes)
    ).alias("seen")
    term_counts = materialize(
        occurrences.dropna(subset=["label", "term"])
        .groupBy("term")
        .agg(counts_by_label),
        "term-counts",
    )

    def get_term_count(class_index: int) -> Column:
        return fill_default(col("seen")[class_index], 0)

    # Each label's base score is that of a text with no terms. Only terms seen in training have a row in term_counts.
    absence_exprs = (
        F.sum(log1p(-get_term_count(class_index) / (size + 1)))
        for class_index, size in enumerate(class_sizes.values())
    )
    scores = []
    for class_index, ((name, size), absence_score) in enumerate(
        zip(class_sizes.items(), term_counts.agg(*absence_exprs).first())
    ):
        base_score = (
            math.log(size)
            + vocabulary_size * math.log1p(-1 / (size + 2))
            + (absence_score or 0.0)
        )
        log_odds = when(col("term").isNull(), 0.0).otherwise(
            log(
                (get_term_count(class_index) + 1)
                / (size + 1 - get_term_count(class_index))
            )
        )
        score = (
            F.sum(rint(log_odds / _FIXED_POINT_UNIT).cast("long")) * _FIXED_POINT_UNIT
            + base_score
        )
        scores.append(struct(score.alias("score"), lit(name).alias("label")))
    joined = lookup_join(
        occurrences, term_counts, ["term"], "left", spread_by=key_columns
    )
    return joined.groupBy(*key_columns).agg(
        array_max(array(*scores))["label"].alias("prediction")
    )
