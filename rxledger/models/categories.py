"""Predict therapeutic categories from generic names.

Drugs in the same class share a stem. Training maps each character 4-gram to its most frequent
category and a confidence weight; a new name is classified by a weighted vote of its n-grams. The
model is a DataFrame, so neither names nor categories have to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    explode,
    expr,
    isnull,
    sha1,
    substring,
)

from rxledger.functions.text import canonical_name, char_ngrams
from rxledger.operators.joins import skew_aware_join

# Hold out all rows for names whose SHA-1 starts with one of these digits (3 in 16 names).
HELD_OUT_DIGITS = ("0", "1", "2")


def fit_ngram_model(labelled: DataFrame) -> DataFrame:
    """Fit a category and weight per n-gram (``fragment``) from ``name`` and ``category`` rows."""
    ngram_counts = (
        labelled.select("name", "category")
        .distinct()
        .select(explode(_name_ngrams()).alias("fragment"), "category")
        .groupBy("fragment", "category")
        .agg(count("*").alias("names"))
    )
    # +2 down-weights rare n-grams; the exponent lets a few specific ones outweigh many ambiguous.
    return ngram_counts.groupBy("fragment").agg(
        expr("max(struct(names, category)).category AS category"),
        expr("CAST(pow(max(names) / (sum(names) + 2), 4) AS decimal(10, 9)) AS weight"),
    )


def predict_categories(names: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``predicted_category`` for each distinct ``name``."""
    ngrams = (
        names.select("name").distinct().withColumn("fragment", explode(_name_ngrams()))
    )
    return (
        skew_aware_join(ngrams, model, "fragment")
        .groupBy("name", "category")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("name")
        .agg(expr("max(struct(votes, category)).category AS predicted_category"))
    )


def impute_categories(clean: DataFrame) -> DataFrame:
    """Predict a category for rows that have a name and are either unlabelled or held out."""
    named = clean.select(
        "shortage_key",
        canonical_name("generic_name").alias("name"),
        col("therapeutic_category").alias("category"),
    ).filter("name IS NOT NULL")
    to_score = isnull("category") | substring(sha1("name"), 1, 1).isin(*HELD_OUT_DIGITS)
    predictions = predict_categories(
        named.filter(to_score), fit_ngram_model(named.filter(~to_score))
    )
    return skew_aware_join(named.filter(to_score), predictions, "name", "left").select(
        "shortage_key", col("category").alias("actual_category"), "predicted_category"
    )


def held_out_accuracy(imputed: DataFrame) -> float | None:
    """Return the accuracy on held-out rows, or None if there are none."""
    held_out = imputed.filter("actual_category IS NOT NULL")
    [(accuracy,)] = held_out.selectExpr(
        "avg(int(actual_category <=> predicted_category))"
    ).collect()
    return accuracy


def _name_ngrams() -> Column:
    """Return the distinct 4-grams of ``name``, plus an empty one as a majority-class fallback."""
    ngrams = char_ngrams(expr("' ' || name || ' '"), 4)
    return array_distinct(array_append(ngrams, ""))
