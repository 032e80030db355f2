"""Exact association rule mining with one- or two-item antecedents."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotbook.operators.joins import lookup
from depotbook.operators.stacking import union_tables
from depotbook.storage.scratch import materialize


def association_rules(
    basket_items: DataFrame,
    min_baskets: int,
    min_confidence: Decimal,
    block_size: int = 256,
) -> DataFrame:
    """Return rules from ``if_a`` and optional ``if_b`` to ``then``, with count, confidence and lift.

    ``basket_items`` must have distinct ``basket`` and ``item`` rows. Itemsets grow one item at a
    time, and only frequent itemsets are extended. MLlib's FP-growth cannot be capped at three
    items, so a few identical large baskets would make it enumerate all their subsets.

    Each basket is split into blocks of about ``block_size`` items, and each pair of blocks gets its
    own join key. This spreads the combinations of an arbitrarily large basket across tasks.
    """
    basket_items = materialize(basket_items.withColumnRenamed("item", "a"))
    block_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    items = basket_items.groupBy("a").agg(F.count("*").alias("baskets"))
    items = items.filter(F.col("baskets") >= min_baskets)
    pruned = materialize(
        lookup(lookup(basket_items, items, ["a"], "semi"), block_counts, ["basket"])
    )
    basket_pairs = _extend_itemsets(pruned, ["a"], "b")
    pairs = materialize(_frequent_itemsets(basket_pairs, ["a", "b"], min_baskets))
    basket_triples = _extend_itemsets(
        lookup(basket_pairs, pairs, ["a", "b"], "semi"), ["a", "b"], "c"
    )
    basket_triples = lookup(basket_triples, pairs, {"a": "b", "b": "c"}, "semi")
    triples = _frequent_itemsets(basket_triples, ["a", "b", "c"], min_baskets)

    rules = union_tables(
        [_generate_rules(pairs, ["a", "b"]), _generate_rules(triples, ["a", "b", "c"])]
    )
    antecedents = union_tables([items, pairs]).select(
        "a", "b", F.col("baskets").alias("leading")
    )
    rules = lookup(rules, antecedents, {"a": "if_a", "b": "if_b"}, nulls_match=True)
    rules = rules.filter(F.col("baskets") >= F.col("leading") * F.lit(min_confidence))
    rules = lookup(
        rules, items.select("a", F.col("baskets").alias("following")), {"a": "then"}
    )
    confidence = F.col("baskets") / F.col("leading")
    lift = confidence * block_counts.agg(F.count("*")).scalar() / F.col("following")
    return rules.select(
        "if_a",
        "if_b",
        "then",
        "baskets",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _extend_itemsets(
    itemsets: DataFrame, item_cols: Sequence[str], new_col: str
) -> DataFrame:
    """Self-join a basket's itemsets that differ only in their last item, keeping items sorted."""
    *prefix_cols, last_col = item_cols

    def add_salt(
        df: DataFrame, item_col: str, hash_col: str, replica_col: str
    ) -> DataFrame:
        salted = df.withColumn(hash_col, F.pmod(F.xxhash64(item_col), F.col("blocks")))
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )

    salts = ["last_block", "new_block"]
    suffixes = add_salt(
        itemsets.withColumnRenamed(last_col, new_col), new_col, *reversed(salts)
    ).drop("blocks")
    joined = lookup(
        add_salt(itemsets, last_col, *salts),
        suffixes,
        ["basket", *prefix_cols, *salts],
        "inner",
    )
    return joined.filter(F.col(last_col) < F.col(new_col)).drop(*salts)


def _frequent_itemsets(
    itemsets: DataFrame, item_cols: Sequence[str], min_baskets: int
) -> DataFrame:
    counts = itemsets.groupBy(*item_cols).agg(F.count("*").alias("baskets"))
    return counts.filter(F.col("baskets") >= min_baskets)


def _generate_rules(itemsets: DataFrame, item_cols: Sequence[str]) -> DataFrame:
    """Generate one rule per item of each itemset, with that item as the consequent."""
    antecedent = F.array_remove(F.array(*item_cols), F.col("then"))
    return itemsets.withColumn("then", F.explode(F.array(*item_cols))).select(
        F.get(antecedent, 0).alias("if_a"),
        F.get(antecedent, 1).alias("if_b"),
        "then",
        "baskets",
    )
