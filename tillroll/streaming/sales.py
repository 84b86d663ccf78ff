"""Streaming results from invoice lines, independent of arrival order and micro-batch boundaries."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import as_double, mean_gap_days
from tillroll.functions.times import truncate_to_day, truncate_to_hour
from tillroll.operators.affinity import basket_lines, code_pairs
from tillroll.operators.catalogue import Catalogue
from tillroll.operators.changes import pair_count_changes, presence_changes
from tillroll.operators.prepare import (
    dated_lines,
    is_return,
    is_sale,
    sales_lines,
    add_time_and_total,
)
from tillroll.schema import INVOICE_LINE
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Store, StoredTable, sum_by_key
from tillroll.streaming.runner import LiveResult, deduplicate_stream

HOURS = StoredTable(
    "hours",
    "hour_start timestamp_ntz, total_orders bigint, revenue decimal(38,3)",
    sum_by_key("hour_start"),
)
CUSTOMERS = StoredTable(
    "customers",
    "customer_id bigint, first_purchase timestamp_ntz, last_purchase timestamp_ntz, purchase_times bigint,"
    " frequency bigint, monetary decimal(38,3)",
    sum_by_key("customer_id", first_purchase=F.min, last_purchase=F.max),
)
CODE_LINES = StoredTable(
    "code_lines",
    "invoice_no string, stock_code string, lines bigint",
    sum_by_key("invoice_no", "stock_code"),
    sorted_by="invoice_no",
)
CODE_PAIRS = StoredTable(
    "code_pairs",
    "item_a_code string, item_b_code string, purchase_count bigint",
    sum_by_key("item_a_code", "item_b_code"),
)
ALERTS = StoredTable(
    "alerts",
    "customer_id bigint, stock_code string, return_ts timestamp_ntz",
    lambda alerts: alerts.distinct(),
    sorted_by="return_ts",
)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _hour_updates(lines: DataFrame) -> DataFrame:
    """Compute each micro-batch's hourly deltas: all of its revenue, and invoices not yet counted in that hour."""
    sales = dated_lines(sales_lines(add_time_and_total(lines))).withColumn(
        "hour_start", truncate_to_hour("invoice_ts")
    )
    return _union_by_name(
        deduplicate_stream(sales, "hour_start", "invoice_no").select(
            "hour_start", F.lit(1).alias("total_orders")
        ),
        sales.select("hour_start", F.col("line_total").alias("revenue")),
    )


HOURLY_ORDERS = LiveResult(
    INVOICE_LINE,
    (HOURS,),
    _hour_updates,
    lambda store, batch: {HOURS: HOURS.folded(batch)},
    lambda store: store.read(HOURS).withColumn("revenue", as_double("revenue")),
)


def _customer_updates(lines: DataFrame) -> DataFrame:
    """Compute each micro-batch's customer deltas.

    State is keyed per invoice and per timestamp, so no customer builds up a large state entry.
    """
    sales = sales_lines(add_time_and_total(lines))
    ts = F.col("invoice_ts")
    return _union_by_name(
        deduplicate_stream(dated_lines(sales), "customer_id", "invoice_ts").select(
            "customer_id",
            ts.alias("first_purchase"),
            ts.alias("last_purchase"),
            F.lit(1).alias("purchase_times"),
        ),
        deduplicate_stream(sales, "customer_id", "invoice_no").select(
            "customer_id", F.lit(1).alias("frequency")
        ),
        sales.select("customer_id", F.col("line_total").alias("monetary")),
    )


def _read_customer_metrics(store: Store) -> DataFrame:
    cadence = mean_gap_days("first_purchase", "last_purchase", "purchase_times")
    return store.read(CUSTOMERS).select(
        "customer_id",
        "last_purchase",
        "frequency",
        as_double("monetary"),
        cadence.alias("avg_cadence_days"),
    )


CUSTOMER_METRICS = LiveResult(
    INVOICE_LINE,
    (CUSTOMERS,),
    _customer_updates,
    lambda store, batch: {CUSTOMERS: CUSTOMERS.folded(batch)},
    _read_customer_metrics,
)


def _pair_changes(store: Store, batch: DataFrame) -> dict[StoredTable, DataFrame]:
    """Pair each invoice's new stock codes with each other and with its existing codes."""
    if not store.version:
        line_counts = CODE_LINES.folded(batch.withColumnRenamed("weight", "lines"))
        return {CODE_LINES: line_counts, CODE_PAIRS: code_pairs(Catalogue.of(batch))}
    line_counts = materialize(presence_changes(store.lookup(CODE_LINES, batch), batch))
    pair_deltas = pair_count_changes(line_counts, ["stock_code"]).toDF(
        *CODE_PAIRS.schema.names
    )
    return {
        CODE_LINES: line_counts.filter("lines != 0"),
        CODE_PAIRS: CODE_PAIRS.folded(pair_deltas),
    }


PRODUCT_PAIRS = LiveResult(
    INVOICE_LINE,
    (CODE_LINES, CODE_PAIRS),
    lambda lines: basket_lines(sales_lines(lines)).select(
        "invoice_no", "stock_code", F.lit(1).alias("weight")
    ),
    _pair_changes,
    lambda store: store.read(CODE_PAIRS),
)


def _find_quick_returns(lines: DataFrame) -> DataFrame:
    """Find returns made within 24 hours after a sale of the same stock code to the same customer.

    The lookback window spans the end of one day and the start of the next, so it contains a sale
    only if it contains a day's first or last sale. State per customer, stock code and day is
    therefore limited to two sale timestamps plus the distinct return timestamps of that day and
    the next, regardless of the number of lines.
    """
    ts = F.col("invoice_ts")
    events = dated_lines(
        add_time_and_total(lines)
        .filter(is_sale() | is_return())
        .dropna(subset=["customer_id", "stock_code"])
    )
    day = truncate_to_day("invoice_ts")
    day_buckets = F.when(is_return(), F.array(day, F.date_sub(day, 1))).otherwise(
        F.array(day)
    )
    state = (
        events.withColumn("day", F.explode(day_buckets))
        .groupBy("customer_id", "stock_code", "day")
        .agg(
            F.min(F.when(~is_return(), ts)).alias("first_sale"),
            F.max(F.when(~is_return(), ts)).alias("last_sale"),
            F.collect_set(F.when(is_return(), ts)).alias("returns"),
        )
    )
    lookback_bounds = (
        F.col("return_ts") - F.expr("INTERVAL 24 HOURS"),
        F.col("return_ts"),
    )
    return (
        state.withColumn("return_ts", F.explode("returns"))
        .filter(
            F.col("first_sale").between(*lookback_bounds)
            | F.col("last_sale").between(*lookback_bounds)
        )
        .select("customer_id", "stock_code", "return_ts")
    )


def _filter_new_alerts(store: Store, batch: DataFrame) -> dict[StoredTable, DataFrame]:
    """Drop alerts that are already stored, since each new line for a day re-emits that day's matches."""
    matches = materialize(ALERTS.folded(batch))
    return {
        ALERTS: matches.join(
            store.lookup(ALERTS, matches), matches.columns, "left_anti"
        )
    }


QUICK_RETURNS = LiveResult(
    INVOICE_LINE,
    (ALERTS,),
    _find_quick_returns,
    _filter_new_alerts,
    lambda store: store.read(ALERTS),
)
