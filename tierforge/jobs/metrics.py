"""Metric jobs: named aggregates over the current order items, published as views."""

from pyspark.sql import DataFrame, SparkSession

from tierforge.jobs.estate import ITEMS, ORDERS
from tierforge.operators.lookups import join_lookup
from tierforge.plans.layers import Metric
from tierforge.plans.metrics import publish_metrics
from tierforge.tables.warehouse import Warehouse

_ITEMS_GOLD = "items_gold"


def open_value_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the net value of open items with a positive quantity, by plant and currency."""
    is_open = "item_status IN ('A', 'B') AND quantity > 0"
    metric = Metric(
        "open_value",
        _ITEMS_GOLD,
        "sum(net_value)",
        dimensions=("plant", "currency"),
        filter=is_open,
    )
    return _publish_and_read_metrics(ITEMS.current(spark, data_dir), [metric])


def average_order_value_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total net value of EUR items divided by their distinct order count."""
    average_sql = "try_divide(CAST(sum(net_value) AS double), count(DISTINCT order_id))"
    metric = Metric(
        "average_order_value", _ITEMS_GOLD, average_sql, filter="currency = 'EUR'"
    )
    return _publish_and_read_metrics(ITEMS.current(spark, data_dir), [metric])


def reach_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of orders, customers and materials per sales organisation.

    HyperLogLog sketches with 2^14 registers typically have under 1% error and are partially
    aggregated before the shuffle.
    """
    id_cols = {
        "orders": "order_id",
        "customers": "customer_id",
        "materials": "material_id",
    }
    estimates = {
        f"{name}_estimate": f"hll_sketch_estimate(hll_sketch_agg({col}, 14))"
        for name, col in id_cols.items()
    }
    metrics = [
        Metric(
            name,
            _ITEMS_GOLD,
            sql,
            dimensions=("sales_org",),
            output_view="metric_reach",
        )
        for name, sql in {"item_count": "count(*)", **estimates}.items()
    ]
    orders = ORDERS.current(spark, data_dir).select(
        "order_id", "sales_org", "customer_id"
    )
    return _publish_and_read_metrics(
        join_lookup(ITEMS.current(spark, data_dir), orders, ORDERS.keys, "inner"),
        metrics,
    )


def item_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of item value, by plant and currency."""
    # The three metrics share the same aggregate expression, so Spark builds one sketch for all of them.
    percentile_sql = "approx_percentile(net_value, array(0.5, 0.9, 0.99))"
    percentiles = {
        name: f"{percentile_sql}[{index}]"
        for index, name in enumerate(("p50", "p90", "p99"))
    }
    metrics = [
        Metric(
            name,
            _ITEMS_GOLD,
            sql,
            ("plant", "currency"),
            "net_value IS NOT NULL",
            output_view="metric_item_value",
        )
        for name, sql in {"item_count": "count(*)", **percentiles}.items()
    ]
    return _publish_and_read_metrics(ITEMS.current(spark, data_dir), metrics)


def _publish_and_read_metrics(gold_df: DataFrame, metrics: list[Metric]) -> DataFrame:
    """Publish metrics over ``gold_df`` and read their shared output view."""
    warehouse = Warehouse.temporary(gold_df.sparkSession)
    warehouse.attach(_ITEMS_GOLD, gold_df)
    publish_metrics(metrics, warehouse)
    return warehouse.read(metrics[0].view_name)
