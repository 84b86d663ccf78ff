"""Streaming results from the feed, where a later delivery can retract an earlier one.

A streaming aggregation emits only the new value of a key, not the one it replaces. These jobs
therefore track each line's applied version in the store and commit it atomically with the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import units_returned, units_sold
from tillroll.functions.times import truncate_to_day
from tillroll.operators.changes import one_version, version_changes
from tillroll.operators.prepare import (
    DEFAULT_RULES,
    ProductRules,
    parse_invoice_time,
    product_lines,
)
from tillroll.operators.returns import MIN_SOLD, return_rate
from tillroll.plans.refresh import CURRENT_LINES, MaintainedResult, TableChanges
from tillroll.schema import FEED_DELIVERY, PRODUCT
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Store, StoredTable, sum_by_key
from tillroll.streaming.runner import LiveResult

VOLUMES = StoredTable(
    "product_volumes",
    "stock_code string, description string, total_sold bigint, total_returned bigint, lines bigint",
    sum_by_key(*PRODUCT),
)
FIRST_DELIVERIES = StoredTable(
    "first_deliveries",
    "line_id bigint, received_at timestamp_ntz, invoice_ts timestamp_ntz",
    lambda deliveries: one_version(deliveries, F.min),
    sorted_by="line_id",
)
DAYS = StoredTable(
    "days",
    "received_day date, deliveries bigint, new_lines bigint, late_lines bigint, undated_lines bigint",
    sum_by_key("received_day"),
)


def live_result_from_feed(result: MaintainedResult) -> LiveResult:
    """Adapt a batch-refreshed result for streaming. The stream can take over the batch job's store."""
    tables = (CURRENT_LINES, *result.tables)
    return LiveResult(
        FEED_DELIVERY,
        tables,
        lambda feed: feed,
        result.changes_from,
        result.rows,
        ignores_repeats=True,
    )


def live_return_rates(
    rules: ProductRules = DEFAULT_RULES, min_sold: int = MIN_SOLD
) -> LiveResult:
    """Track the return rate of each product with a current line; ``well_sold`` flags sales above ``min_sold``."""

    def compute_changes(store: Store, lines: DataFrame) -> TableChanges:
        weight = F.col("weight")
        deltas = {
            "total_sold": weight * units_sold(),
            "total_returned": weight * units_returned(),
            "lines": weight,
        }
        return {
            VOLUMES: VOLUMES.folded(product_lines(lines, rules).withColumns(deltas))
        }

    def read_result(store: Store) -> DataFrame:
        derived_cols = {
            "return_rate": return_rate(),
            "well_sold": F.col("total_sold") > min_sold,
        }
        return store.read(VOLUMES).drop("lines").withColumns(derived_cols)

    return live_result_from_feed(
        MaintainedResult((VOLUMES,), compute_changes, read_result)
    )


def live_feed_lateness(late_after_minutes: int = 60) -> LiveResult:
    """Count deliveries, new and resent lines, and late or undated new lines by arrival date."""

    def compute_changes(store: Store, batch: DataFrame) -> TableChanges:
        first_delivery_changes = materialize(
            version_changes(store.lookup(FIRST_DELIVERIES, batch), batch, F.min)
        )
        weight = F.col("weight")
        invoice_ts = F.col("invoice_ts")
        is_late = F.col("received_at") > F.timestamp_add(
            "MINUTE", F.lit(late_after_minutes), invoice_ts
        )
        day = truncate_to_day("received_at").alias("received_day")
        arrivals = first_delivery_changes.select(
            day,
            weight.alias("new_lines"),
            F.when(is_late, weight).alias("late_lines"),
            F.when(invoice_ts.isNull(), weight).alias("undated_lines"),
        )
        deltas = arrivals.unionByName(
            batch.select(day, F.lit(1).alias("deliveries")), allowMissingColumns=True
        )
        return {
            FIRST_DELIVERIES: first_delivery_changes.filter(weight > 0),
            DAYS: DAYS.folded(deltas),
        }

    def read_result(store: Store) -> DataFrame:
        resent = (F.col("deliveries") - F.col("new_lines")).alias("resent")
        return store.read(DAYS).select(
            "received_day",
            "deliveries",
            "new_lines",
            resent,
            "late_lines",
            "undated_lines",
        )

    def extract_timestamps(deliveries: DataFrame) -> DataFrame:
        return parse_invoice_time(deliveries).select(
            "line_id", "received_at", "invoice_ts"
        )

    return LiveResult(
        FEED_DELIVERY,
        (FIRST_DELIVERIES, DAYS),
        extract_timestamps,
        compute_changes,
        read_result,
    )
