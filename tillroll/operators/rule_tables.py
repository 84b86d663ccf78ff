"""Exclusion rules stored in a table with columns ``rule_id``, ``rule_kind`` and ``rule_text``.

A ``code`` rule matches a stock code exactly, a ``prefix`` rule matches the start of a stock code,
and a ``keyword`` rule matches a substring of the description; the last two are case-insensitive.
Rule text is matched literally. Rules with an unknown kind or no text match nothing.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import zero_if_null
from tillroll.functions.text import character_ngrams
from tillroll.operators.prepare import DEFAULT_RULES, ProductRules, is_product
from tillroll.schema import PRODUCT
from tillroll.sources.scratch import materialize


def rule_matches(products: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return each row of ``products`` once per matching rule, with the ``rule_id``.

    To avoid a cross join, prefix and keyword rules use their first n characters as a join key,
    where n is the length of the shortest such rule. Only products with that key are checked in full.
    """
    kind = F.col("rule_kind")
    rules = rule_table.filter(
        kind.isin("code", "prefix", "keyword") & (F.col("rule_text") != "")
    ).select(
        "rule_id",
        kind,
        F.when(kind == "code", F.col("rule_text"))
        .otherwise(F.lower("rule_text"))
        .alias("literal"),
    )
    literal = F.col("literal")
    key_length = (
        rules.filter(kind != "code").agg(F.min(F.length(literal))).first()[0] or 1
    )
    keyed_rules = rules.withColumn(
        "key",
        F.when(kind == "code", literal).otherwise(F.substring(literal, 1, key_length)),
    )

    code = F.lower("stock_code")
    description = F.lower("description")
    keys_by_kind = F.create_map(
        *(F.lit("code"), F.array("stock_code")),
        *(F.lit("prefix"), F.array(F.substring(code, 1, key_length))),
        *(F.lit("keyword"), character_ngrams(description, key_length)),
    )
    products_by_kind = products.select(
        "*", F.explode(keys_by_kind).alias("rule_kind", "keys")
    )
    keyed_products = products_by_kind.withColumn("key", F.explode("keys"))
    is_match = (
        F.when(kind == "prefix", code.startswith(literal))
        .when(kind == "keyword", description.contains(literal))
        .otherwise(True)
    )
    return (
        keyed_products.join(keyed_rules, ["rule_kind", "key"])
        .filter(is_match)
        .select(*products.columns, "rule_id")
    )


def exclude_by_rule_table(products: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Drop rows that match any rule from a table of real products, such as return rates."""
    materialized = materialize(products)
    return materialized.join(
        rule_matches(materialized.select(*PRODUCT), rule_table),
        list(PRODUCT),
        "left_anti",
    )


def audit_rule_table(
    lines: DataFrame, rule_table: DataFrame, rules: ProductRules = DEFAULT_RULES
) -> DataFrame:
    """Count the lines matched by each rule in ``rule_table``.

    ``newly_removed`` counts the matched lines that ``rules`` would have kept, and
    ``removed_only_here`` counts the subset of those that no other rule matches.
    """
    products = (
        lines.groupBy(*PRODUCT)
        .agg(F.count("*").alias("lines"))
        .withColumn("kept_lines", F.when(is_product(rules), F.col("lines")))
    )
    counts = {
        "matched_lines": F.col("lines"),
        "newly_removed": F.col("kept_lines"),
        "removed_only_here": F.when(F.col("matching_rules") == 1, F.col("kept_lines")),
    }
    rule_stats = (
        rule_matches(products, rule_table)
        .withColumn("matching_rules", F.count("*").over(Window.partitionBy(*PRODUCT)))
        .groupBy("rule_id")
        .agg(*[F.sum(value).alias(name) for name, value in counts.items()])
    )
    return rule_table.join(rule_stats, "rule_id", "left").select(
        "rule_id",
        "rule_kind",
        "rule_text",
        *[zero_if_null(name).alias(name) for name in counts],
    )
