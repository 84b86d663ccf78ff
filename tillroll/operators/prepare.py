"""Prepare the two base datasets for the analyses from stored invoice lines.

The *sales base* contains paid purchases by known customers, including fees. The *product base*
contains all lines for real products, including returns and anonymous lines.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import contains_any, starts_with_any
from tillroll.functions.times import INVOICE_TIME_FORMAT, wall_clock_time
from tillroll.operators.layout import with_column_evaluated_once


@dataclass(frozen=True)
class ProductRules:
    """Exclusion rules for non-product lines such as fees, vouchers and staff notes.

    ``codes`` are exact, case-sensitive stock codes. Stock code ``prefixes`` and description
    ``keywords`` are case-insensitive, and keywords match as substrings, even inside a word.
    """

    codes: tuple[str, ...] = ()
    prefixes: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()

    def extended(
        self,
        codes: Iterable[str] = (),
        prefixes: Iterable[str] = (),
        keywords: Iterable[str] = (),
    ) -> "ProductRules":
        """Return a copy with the given codes, prefixes and keywords appended."""
        return ProductRules(
            (*self.codes, *codes),
            (*self.prefixes, *prefixes),
            (*self.keywords, *keywords),
        )


# Common codes for postage, discounts, fees, samples and vouchers, and keywords used in stock notes.
DEFAULT_RULES = ProductRules(
    codes=(
        "POST",
        "D",
        "M",
        "BANK CHARGE",
        "AMAZONFEE",
        "CRUK",
        "DOT",
        "S",
        "gift_0001_20",
    ),
    prefixes=("gift_", "post", "bank", "amazonfee", "fee", "cruk"),
    keywords=(
        "manual",
        "adjust",
        "error",
        "test",
        "wrongly coded",
        "incorrectly credited",
        "broken",
        "found",
        "thrown away",
        "gift card",
        "postage",
        "bank charge",
    ),
)


def parse_invoice_time(lines: DataFrame, fmt: str = INVOICE_TIME_FORMAT) -> DataFrame:
    """Parse ``invoice_date`` into ``invoice_ts``. Lines that fail to parse are kept with a null timestamp."""
    return lines.withColumn("invoice_ts", wall_clock_time(F.col("invoice_date"), fmt))


def add_line_total(lines: DataFrame) -> DataFrame:
    """Add ``line_total``, quantity times price as an exact decimal; negative for a return."""
    return lines.withColumn("line_total", F.col("quantity") * F.col("unit_price"))


def add_time_and_total(lines: DataFrame, fmt: str = INVOICE_TIME_FORMAT) -> DataFrame:
    """Add ``invoice_ts`` and ``line_total``. Column pruning skips either one if it is unused."""
    return add_line_total(parse_invoice_time(lines, fmt))


def dated_lines(lines: DataFrame) -> DataFrame:
    """Return the typed lines with a non-null ``invoice_ts``."""
    return with_column_evaluated_once(lines, "invoice_ts", F.col("invoice_ts")).filter(
        F.col("invoice_ts").isNotNull()
    )


def is_sale() -> Column:
    """Return whether a line has a known customer, a positive quantity and a positive price."""
    return (
        F.col("customer_id").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
    )


def is_return() -> Column:
    """Return whether a line has a negative quantity. The invoice number is not used to detect returns."""
    return F.col("quantity") < 0


def sales_lines(lines: DataFrame) -> DataFrame:
    """Filter lines to the sales base. Also apply :func:`product_lines` to exclude postage and fees."""
    return lines.filter(is_sale())


def _has_allowed_code(excluded_codes: Iterable[str]) -> Column:
    return F.col("stock_code").isNotNull() & ~F.col("stock_code").isin(
        list(excluded_codes)
    )


def exclude_codes(lines: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Drop lines whose stock code is null or exactly one of ``codes``."""
    return lines.filter(_has_allowed_code(codes))


def exclude_code_prefixes(lines: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Drop lines whose stock code starts with one of ``prefixes``, ignoring case."""
    return lines.filter(
        F.col("stock_code").isNull() | ~starts_with_any(F.col("stock_code"), prefixes)
    )


def exclude_descriptions(lines: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Drop lines whose description is null or contains one of ``keywords``, ignoring case."""
    return lines.filter(~contains_any(F.col("description"), keywords))


def is_product(rules: ProductRules = DEFAULT_RULES) -> Column:
    """Return whether a line has a code and a description that no rule excludes; never null."""
    return (
        _has_allowed_code(rules.codes)
        & F.col("description").isNotNull()
        & ~starts_with_any(F.col("stock_code"), rules.prefixes)
        & ~contains_any(F.col("description"), rules.keywords)
    )


def product_lines(lines: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Filter lines to the product base."""
    return lines.filter(is_product(rules))


def product_lines_without_pushdown(
    df: DataFrame, rules: ProductRules = DEFAULT_RULES
) -> DataFrame:
    """Filter like :func:`product_lines` without predicate pushdown, for data reduced by an aggregation or join."""
    return (
        with_column_evaluated_once(df, "_is_product", is_product(rules))
        .filter("_is_product")
        .drop("_is_product")
    )
