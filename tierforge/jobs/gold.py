"""Gold jobs: business tables and views built from the current items, orders and materials."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.jobs.estate import (
    FEEDS,
    ITEMS,
    MATERIALS,
    ORDERS,
    RUNS,
    SYSTEM_TYPES,
    Feed,
    is_new_in_run,
    filter_landed_by_run,
    prepare_text_source,
)
from tierforge.operators.changes import ChangeSpec
from tierforge.operators.expectations import DROP, Expectation
from tierforge.operators.graph import resolve_hierarchy
from tierforge.operators.joins import join_as_of
from tierforge.operators.lookups import prepare_lookup_for_join
from tierforge.operators.ordering import OrderedGroups, running_sum
from tierforge.plans.gold import Transforms, build_gold
from tierforge.plans.layers import (
    APPEND_ONLY,
    MATERIALIZED_VIEW,
    VIEW,
    BronzeLayer,
    CustomTransform,
    GoldLayer,
    SilverLayer,
    SqlStep,
)
from tierforge.session import run_concurrently
from tierforge.streaming.bronze import load_bronze
from tierforge.streaming.capture import upsert_changes
from tierforge.streaming.silver import load_silver
from tierforge.tables.scratch import materialize
from tierforge.tables.warehouse import Warehouse

MONTHLY_REVENUE = """
    SELECT orders.sales_org, trunc(orders.order_date, 'month') AS order_month, materials.material_group,
           items.currency, count(*) AS item_count, count(DISTINCT items.order_id) AS order_count,
           sum(items.net_value) AS revenue
    FROM {silver_table} items
    JOIN orders USING (order_id)
    LEFT JOIN materials USING (material_id)
    WHERE orders.order_status IS DISTINCT FROM 'CANCELLED'
    GROUP BY ALL
"""
# There are only a few markets, so rank() partitioned by market would sort each in a single task. Instead, count
# customers per distinct revenue and per narrow revenue band, so the per-market window only processes band totals.
CUSTOMER_RANKING = (
    SqlStep(
        "SELECT order_id, currency, sum(coalesce(net_value, 0)) AS order_value FROM {silver_table} GROUP BY ALL",
        output_view="order_values",
        order=10,
    ),
    SqlStep(
        """SELECT struct(sales_org, currency) AS market, customer_id, count(*) AS order_count,
                  sum(order_value) AS revenue
           FROM order_values JOIN orders USING (order_id)
           WHERE customer_id IS NOT NULL
           GROUP BY sales_org, currency, customer_id""",
        output_view="customers",
        order=20,
    ),
    SqlStep(
        """SELECT market, floor(64 * sign(revenue) * log1p(abs(revenue))) AS band, revenue, count(*) AS tied,
                  sum(revenue) AS total
           FROM customers GROUP BY market, revenue""",
        output_view="levels",
        order=30,
    ),
    SqlStep(
        """SELECT market, band, sum(sum(total)) OVER (PARTITION BY market) AS market_total,
                  sum(sum(tied)) OVER (PARTITION BY market ORDER BY band DESC) - sum(tied) AS in_higher_bands
           FROM levels GROUP BY market, band""",
        output_view="bands",
        order=31,
    ),
    SqlStep(
        """SELECT market, revenue, market_total,
                  in_higher_bands + sum(tied) OVER (PARTITION BY market, band ORDER BY revenue DESC) - tied AS ahead
           FROM levels JOIN bands USING (market, band)""",
        output_view="standings",
        order=32,
    ),
    SqlStep(
        """SELECT market.*, customer_id, order_count, revenue, CAST(ahead + 1 AS int) AS revenue_rank,
                  try_divide(CAST(revenue AS double), CAST(market_total AS double)) AS revenue_share
           FROM customers JOIN standings USING (market, revenue)""",
        order=33,
    ),
)
# Aggregate first so the window processes one row per account and month, regardless of posting volume.
ACCOUNT_BALANCES = """
    SELECT *, sum(amount) OVER (PARTITION BY account ORDER BY posting_month) AS balance
    FROM (
        SELECT account, trunc(posting_date, 'month') AS posting_month, count(*) AS posting_count,
               sum(amount) AS amount
        FROM {silver_table} GROUP BY ALL
    )
"""


def overwrite_with_new_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders by sales organisation, then overwrite the data and schema with a per-customer summary."""
    queries = (
        "SELECT sales_org, count(*) AS order_count FROM {silver_table} GROUP BY sales_org",
        """SELECT customer_id, count(*) AS order_count, count_if(order_status = 'OPEN') AS open_count,
                  min(order_date) AS first_order_date, max(order_date) AS last_order_date
           FROM {silver_table} GROUP BY customer_id""",
    )
    layers = [
        GoldLayer("order_summary", ORDERS.silver_name, query) for query in queries
    ]
    return build_gold_per_run(spark, data_dir, ORDERS, layers).read("order_summary")


def append_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each run's open and blocked orders, so that gold keeps one snapshot per run."""
    layer = GoldLayer(
        "open_orders",
        ORDERS.silver_name,
        """SELECT order_id, {run} AS written_in, customer_id, sales_org, order_status, __timestamp
           FROM {silver_table} WHERE order_status IN ('OPEN', 'BLOCKED')""",
        load_type="append",
    )
    return build_gold_per_run(
        spark, data_dir, ORDERS, _render_layer_per_run(layer)
    ).read(layer.name)


def append_newer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append bronze item changes newer than the gold high watermark. Late-arriving changes are never loaded."""
    layer = GoldLayer(
        "item_movements",
        ITEMS.bronze_name,
        """SELECT row_id, order_id, item_no, quantity, net_value, __timestamp, __operation_type, {run} AS written_in
           FROM {silver_table}""",
        load_type="delta",
        watermark="__timestamp",
    )
    warehouse = Warehouse.temporary(spark)
    for run, rendered_layer in zip(RUNS, _render_layer_per_run(layer), strict=True):
        warehouse.attach(
            ITEMS.bronze_name, filter_landed_by_run(run, ITEMS.read(spark, data_dir))
        )
        build_gold(rendered_layer, warehouse)
    return warehouse.read(layer.name)


def merge_changed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by material and plant, upserting only the groups that changed since the last run."""
    layer = GoldLayer(
        "plant_demand",
        ITEMS.silver_name,
        """SELECT material_id, plant, {run} AS written_in, count(*) AS item_count, sum(quantity) AS quantity,
                  max(__timestamp) AS last_change
           FROM {silver_table} GROUP BY material_id, plant""",
        load_type="delta_merge",
        watermark="last_change",
        merge_keys=("material_id", "plant"),
    )
    return build_gold_per_run(
        spark, data_dir, ITEMS, _render_layer_per_run(layer)
    ).read(layer.name)


def view_open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of open items after the first run, and read it after the second run has updated silver."""
    layer = GoldLayer(
        "unfinished_items",
        ITEMS.silver_name,
        """SELECT order_id, item_no, material_id, quantity, item_status, description, material_group
           FROM {silver_table} LEFT JOIN materials USING (material_id)
           WHERE item_status IN ('A', 'B') AND deletion_flag IS DISTINCT FROM 'X'""",
        joins={"materials": MATERIALS.silver_name},
        materialization=VIEW,
    )
    value_columns = {
        ITEMS.name: ("material_id", "quantity", "item_status", "deletion_flag"),
        MATERIALS.name: ("description", "material_group"),
    }
    warehouse = Warehouse.temporary(spark)

    def upsert(run: int, feed: Feed) -> None:
        changes = feed.read(spark, data_dir).filter(is_new_in_run(run))
        projected_changes = changes.select(
            "row_id", *feed.keys, *value_columns[feed.name], *SYSTEM_TYPES
        )
        upsert_changes(
            warehouse.table(feed.silver_name), feed.changes, projected_changes
        )

    first_run, second_run = RUNS
    run_concurrently(spark, partial(upsert, first_run), [ITEMS, MATERIALS])
    build_gold(layer, warehouse)
    run_concurrently(spark, partial(upsert, second_run), [ITEMS, MATERIALS])
    return warehouse.read(layer.name)


def materialize_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, refresh and then replace a materialized view of the items with renamed columns."""
    columns = "CAST(order_id AS string) AS sales_document, item_no AS line_number, coalesce(net_value, 0) AS amount"
    new_columns = (
        "to_date(__timestamp) AS changed_on, item_status <=> 'C' AS is_complete"
    )
    layer = GoldLayer(
        "sales_lines",
        ITEMS.silver_name,
        f"SELECT {columns} FROM {{silver_table}}",
        materialization=MATERIALIZED_VIEW,
    )
    warehouse = build_gold_per_run(spark, data_dir, ITEMS, [layer, layer])
    build_gold(
        replace(layer, query=f"SELECT {columns}, {new_columns} FROM {{silver_table}}"),
        warehouse,
    )
    return warehouse.read(layer.name)


def refresh_item_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a journal of all timestamped item changes, with renamed columns.

    Silver is read as a stream, so the second run processes only new rows.
    """
    layer = GoldLayer(
        "item_journal",
        ITEMS.silver_name,
        """SELECT row_id AS entry_id, CAST(order_id AS string) AS sales_document, item_no AS line_number,
                  coalesce(net_value, 0) AS amount, to_date(__timestamp) AS changed_on
           FROM {silver_table} WHERE __timestamp IS NOT NULL""",
        materialization=MATERIALIZED_VIEW,
        row_by_row=True,
    )
    warehouse = Warehouse.temporary(spark)
    for run in RUNS:
        new_changes = ITEMS.read(spark, data_dir).filter(is_new_in_run(run))
        warehouse.table(layer.source).append(
            new_changes.select("row_id", *ITEMS.keys, "net_value", "__timestamp")
        )
        build_gold(layer, warehouse)
    return warehouse.read(layer.name)


def partition_by_order_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the items that have a matching order, partitioned by order year and month."""
    layer = GoldLayer(
        "items_by_month",
        ITEMS.silver_name,
        """SELECT order_id, item_no, sales_org, net_value, currency,
                  year(order_date) AS order_year, month(order_date) AS order_month
           FROM {silver_table} JOIN orders USING (order_id)""",
        joins={"orders": ORDERS.silver_name},
        materialization=MATERIALIZED_VIEW,
        partition_by=("order_year", "order_month"),
    )
    return _build_and_read_gold(spark, data_dir, layer)


def sum_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue of non-cancelled orders by sales organisation, month, material group and currency."""
    joins = {"orders": ORDERS.silver_name, "materials": MATERIALS.silver_name}
    return _build_and_read_gold(
        spark,
        data_dir,
        GoldLayer("monthly_revenue", ITEMS.silver_name, MONTHLY_REVENUE, joins=joins),
    )


def rank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's revenue, rank and share per sales organisation and currency, using multi-step SQL."""
    joins = {"orders": ORDERS.silver_name}
    return _build_and_read_gold(
        spark,
        data_dir,
        GoldLayer(
            "customer_ranks", ITEMS.silver_name, steps=CUSTOMER_RANKING, joins=joins
        ),
    )


def number_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add line numbers and running totals to each order's non-deleted items, using three custom transforms."""
    layer = GoldLayer(
        "order_lines",
        ITEMS.silver_name,
        "SELECT order_id, item_no, net_value, deletion_flag FROM {silver_table}",
        transforms=(
            CustomTransform("number_lines", order=30, module=__name__),
            CustomTransform("drop_flagged", order=10, module=__name__),
            CustomTransform("fill_value", order=20, module=__name__),
        ),
    )
    return _build_and_read_gold(spark, data_dir, layer)


def drop_flagged(items: DataFrame) -> DataFrame:
    return items.filter("deletion_flag IS DISTINCT FROM 'X'").drop("deletion_flag")


def fill_value(items: DataFrame) -> DataFrame:
    return items.withColumn("net_value", F.zeroifnull("net_value"))


def number_lines(items: DataFrame) -> DataFrame:
    items_by_order = OrderedGroups.of(materialize(items), ["order_id"], ["item_no"])
    lines = items_by_order.scan(
        line_rank=running_sum(F.lit(1)), running_value=running_sum(F.col("net_value"))
    ).rows
    return lines.withColumn("line_rank", F.col("line_rank").cast("int"))


def balance_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly account balances from CSV postings, dropping rows with null required columns in bronze."""
    required_columns = ("account", "posting_date", "amount", "__timestamp")
    expectations = tuple(
        Expectation(f"{name}_set", f"{name} IS NOT NULL", DROP)
        for name in required_columns
    )
    bronze = BronzeLayer(
        "postings_bronze",
        prepare_text_source(spark, data_dir, "csv"),
        expectations=expectations,
    )
    silver = SilverLayer(
        "postings_silver",
        bronze.name,
        APPEND_ONLY,
        ChangeSpec(sequence_by=("__timestamp",)),
    )
    gold = GoldLayer("account_balances", silver.name, ACCOUNT_BALANCES)
    warehouse = Warehouse.temporary(spark)
    load_bronze(bronze, warehouse)
    load_silver(silver, warehouse)
    build_gold(gold, warehouse)
    return warehouse.read(gold.name)


def cost_items_at_change_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current item's cost from its material's standard price as of the item's latest change."""
    price_columns = (
        "row_id",
        "material_id",
        "material_group",
        "standard_price",
        *SYSTEM_TYPES,
    )
    materials = MATERIALS.read(spark, data_dir).select(*price_columns)

    def add_standard_cost(items: DataFrame) -> DataFrame:
        return join_as_of(
            materialize(items), materials, MATERIALS.changes, "changed_at", "material"
        ).selectExpr(
            *ITEMS.keys,
            "material_id",
            "changed_at",
            "material.row_id AS material_row_id",
            "material.material_group",
            "material.standard_price",
            "CAST(quantity * material.standard_price AS decimal(24,2)) AS standard_cost",
        )

    layer = GoldLayer(
        "item_costs",
        ITEMS.silver_name,
        "SELECT order_id, item_no, material_id, quantity, __timestamp AS changed_at FROM {silver_table}",
        transforms=(CustomTransform("add_standard_cost"),),
    )
    return _build_and_read_gold(
        spark, data_dir, layer, {"add_standard_cost": add_standard_cost}
    )


def resolve_assemblies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current material's root assembly, hierarchy depth and descendant count."""
    layer = GoldLayer(
        "material_hierarchy",
        MATERIALS.silver_name,
        transforms=(CustomTransform("resolve"),),
    )
    resolve = partial(resolve_hierarchy, node="material_id", parent="parent_id")
    return _build_and_read_gold(spark, data_dir, layer, {"resolve": resolve})


def build_gold_per_run(
    spark: SparkSession, data_dir: str, feed: Feed, layers: list[GoldLayer]
) -> Warehouse:
    """Build one gold layer per run from the feed's silver snapshot for that run."""
    warehouse = Warehouse.temporary(spark)
    for run, layer in zip(RUNS, layers, strict=True):
        warehouse.attach(feed.silver_name, feed.current(spark, data_dir, run))
        build_gold(layer, warehouse)
    return warehouse


def _render_layer_per_run(layer: GoldLayer) -> list[GoldLayer]:
    """Return a copy of the layer for each run, substituting the run number for ``{run}`` in its query."""
    return [
        replace(layer, query=layer.query.replace("{run}", str(run))) for run in RUNS
    ]


def _build_and_read_gold(
    spark: SparkSession,
    data_dir: str,
    layer: GoldLayer,
    transforms: Transforms | None = None,
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    for feed in FEEDS:
        if feed.silver_name == layer.source:
            warehouse.attach(feed.silver_name, feed.current(spark, data_dir))
        elif feed.silver_name in layer.joins.values():
            warehouse.attach(
                feed.silver_name, prepare_lookup_for_join(feed.current(spark, data_dir))
            )
    build_gold(layer, warehouse, transforms)
    return warehouse.read(layer.name)
