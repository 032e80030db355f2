"""Product category prediction from the words in product names."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotbook.functions.money import zero_if_null, safe_divide
from depotbook.functions.text import all_not_null, or_empty
from depotbook.operators.joins import lookup
from depotbook.plans.categories import known_categories
from depotbook.plans.documents import goods_lines
from depotbook.session import run_concurrently
from depotbook.sinks.reports import publish
from depotbook.sources.tables import Source, read_tables
from depotbook.storage.scratch import materialize, output_folder

# Votes are scaled to integers up to this value so that sums do not depend on aggregation order.
_VOTE_SCALE = 10**9


def category_suggestions(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Return a suggested category for every invoiced product, alongside its known category.

    Each word in a name votes for the categories of the *other* products containing that word.
    Suggestions are therefore leave-one-out predictions, and a confident one that disagrees with
    the label indicates possible mislabelling. ``suggestion_agreement`` reports the agreement rate,
    and ``suggested_categories`` prefills the worklist. The category table is not modified.
    """
    invoices, categories = read_tables(spark, source, "invoice_lines", "sku_categories")
    labels = known_categories(categories, "known_category")
    products = materialize(lookup(_most_common_names(invoices), labels, ["sku"]))
    suggestion = F.coalesce("elected", _fallback_category(products))
    suggestions = materialize(
        lookup(products, _predict_categories(products), ["sku"]).select(
            *products.columns,
            suggestion.alias("suggested_category"),
            F.when(suggestion.isNotNull(), zero_if_null("confidence")).alias(
                "confidence"
            ),
        )
    )

    matches_label = F.col("suggested_category") == F.col("known_category")
    agreement = suggestions.agg(
        F.count("known_category").alias("held_out"),
        F.count_if(matches_label).alias("agreeing"),
    )
    outputs = {
        "suggestion_agreement": agreement.withColumn(
            "share", safe_divide("agreeing", "held_out")
        ),
        "suggested_categories": suggestions.filter(F.col("known_category").isNull()),
    }
    out_path = output_folder(spark, out_dir)
    run_concurrently(
        spark, (partial(publish, df, out_path / name) for name, df in outputs.items())
    )
    return suggestions


def _most_common_names(invoices: DataFrame) -> DataFrame:
    """Return the most frequent name for each SKU across its invoice lines."""
    sort_key = F.struct(-F.col("uses"), "sku_name")
    return (
        goods_lines(invoices, "sku")
        .groupBy("sku", "sku_name")
        .agg(F.count("sku_name").alias("uses"))
        .groupBy("sku")
        .agg(or_empty(F.min_by("sku_name", sort_key)).alias("sku_name"))
    )


def _predict_categories(products: DataFrame) -> DataFrame:
    """Predict a category (``elected``) for names sharing a word with another labelled product."""
    tokens = F.regexp_extract_all(F.lower("sku_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    words = products.withColumn("word", F.explode(F.array_distinct(tokens)))
    labelled = words.filter(all_not_null("known_category"))
    category_counts = labelled.groupBy(
        "word", F.col("known_category").alias("category")
    ).count()
    word_totals = category_counts.groupBy("word").agg(F.sum("count").alias("uses"))
    word_stats = lookup(category_counts, word_totals, ["word"])

    support = F.col("count") - F.col("category").eqNullSafe(
        F.col("known_category")
    ).cast("int")
    word_count = F.col("uses") - F.col("known_category").isNotNull().cast("int")
    # Cubing downweights words common to all categories; 0.5 smoothing downweights words seen once.
    vote = F.ceil((support / (word_count + 0.5)) ** 3 * _VOTE_SCALE)
    return (
        lookup(words, word_stats, ["word"], "inner")
        .filter(support > 0)
        .groupBy("sku", "category")
        .agg(F.sum(vote).alias("votes"))
        .groupBy("sku")
        .agg(
            F.min_by("category", F.struct(-F.col("votes"), "category")).alias(
                "elected"
            ),
            # Add 0.1 votes to the denominator so weak votes give low confidence even if unanimous.
            (F.max("votes") / (F.sum("votes") + _VOTE_SCALE / 10)).alias("confidence"),
        )
    )


def _fallback_category(products: DataFrame) -> Column:
    """Return the most common category among the other products, for names with no prediction."""
    category_counts = (
        products.filter(all_not_null("known_category"))
        .groupBy("known_category")
        .count()
    )
    top_two = category_counts.orderBy(F.desc("count"), "known_category").take(2)
    (first, first_count), (second, second_count) = [*top_two, (None, 0), (None, 0)][:2]
    # Holding out one of its own products can drop the top category to second place.
    remains_top = first_count > 1 and (1 - first_count, first) < (
        -second_count,
        second or "",
    )
    in_top_category = F.col("known_category") == first
    return (
        F.when(in_top_category, first if remains_top else second)
        .otherwise(first)
        .cast("string")
    )
