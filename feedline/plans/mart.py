"""Jobs that build several stored tables in one run and replace them together (see ``feedline.sources.releases``).

``output`` is the folder of the tables on shared storage; by default a fresh one."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.contracts import CUSTOMERS, ORDERS, PAYMENTS, Contract
from feedline.operators import arrival, revenue
from feedline.operators.mart import changed_values, sales_facts
from feedline.operators.silver import silver
from feedline.plans.audit import declared_contracts
from feedline.plans.incremental import customers_history, customers_upsert, orders_silver_upsert, payments_upsert
from feedline.plans.landing import landed_names, silver_from_bronze
from feedline.plans.retail import silver_rows
from feedline.sources.landed import bind_records, feed_files, feed_records, has_alias, read_table, tasks_by_records, with_aliases
from feedline.sources.releases import Releases
from feedline.sources.tables import new_run_dir, store_table

FEEDS = (ORDERS, CUSTOMERS, PAYMENTS)
#: Header names, as normalised, by which some senders call a contract column.
ALIASES = {
    "orders": {"orderid": "order_id", "customerid": "customer_id", "orderdate": "order_date", "qty": "quantity", "unitprice": "unit_price"},
    "customers": {"e_mail": "email"},
}


def sales_mart_refresh(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Refresh the whole retail mart: latest orders, customers and payments, the customer dimension, and the sales facts joined from these stored tables."""
    mart = Releases(spark, output or new_run_dir(spark, "sales-mart"))
    data, stored = mart.stage(
        {
            "orders": orders_silver_upsert(spark, tables_dir),
            "customers": customers_upsert(spark, tables_dir),
            "payments": payments_upsert(spark, tables_dir),
            "customer_history": customers_history(spark, tables_dir),
        }
    )
    facts = {"sales": sales_facts(stored["orders"], stored["payments"], stored["customer_history"])}
    stored |= mart.stage(facts, data)[1]
    mart.switch(data, list(stored))
    return mart.read("sales")


def retail_reports_refresh(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Refresh all revenue reports in one run from the stored silver tables, so that they agree with each other."""
    reports = Releases(spark, output or new_run_dir(spark, "reports"))
    silver_tables = {c.feed: silver_rows(spark, tables_dir, c) for c in (ORDERS, CUSTOMERS)}
    data, stored = reports.stage(silver_tables)
    orders, customers = stored["orders"], stored["customers"]
    computed = {
        "revenue_by_customer": revenue.revenue_by_customer(orders).withColumnRenamed("order_count", "orders"),
        "revenue_by_country": revenue.revenue_by_country(orders, customers),
        "revenue_by_month": revenue.revenue_by_month(orders),
        "revenue_by_product": revenue.revenue_by_product(orders),
        "order_status_summary": revenue.order_status_summary(orders),
    }
    keys = {"customer_id": "int", "country": "string", "month": "date", "currency": "string", "product": "string", "status": "string"}
    rows = [
        table.select(
            F.lit(name).alias("report"),
            *((F.col(k) if k in table.columns else F.lit(None)).cast(t).alias(k) for k, t in keys.items()),
            "total_revenue", F.col("orders").cast("long").alias("orders"),
        )
        for name, table in computed.items()
    ]
    stored |= reports.stage({"reports": reduce(DataFrame.unionByName, rows)}, data)[1]
    reports.switch(data, list(stored))
    return reports.read("reports")


def conformed_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The silver rows of all feeds, stored, so that several releases of one run conform the landed records once."""
    return {c.feed: store_table(silver_rows(spark, tables_dir, c), new_run_dir(spark, f"{c.feed}_conformed")) for c in FEEDS}


def release_silver(spark: SparkSession, conformed: Mapping[str, DataFrame], contracts: Mapping[str, Contract], output: str) -> None:
    """Replace the silver tables of all feeds, rows and columns, in one step.  A contract may leave out columns of
    the feed's built-in one."""
    Releases(spark, output).publish({feed: rows.select(*contracts[feed].names) for feed, rows in conformed.items()})


def describe_release(spark: SparkSession, contracts: Mapping[str, Contract], output: str) -> DataFrame:
    """What a reader finds: for each table and column its place, declared type, rows and filled values."""
    tables = Releases(spark, output)
    release = tables.latest().release
    found = []
    for contract in FEEDS:
        table = tables.read(contract.feed)
        columns = [
            F.struct(F.lit(name).alias("column_name"), F.lit(i).alias("col_no"), F.lit(contracts[contract.feed].type_of(name)).alias("data_type"), F.count("*").alias("table_rows"), F.count(name).alias("filled"))
            for i, name in enumerate(table.columns, 1)
        ]
        each = table.agg(F.array(*columns).alias("columns")).select(F.explode("columns").alias("c"))
        found.append(each.select(F.lit(release).alias("release"), F.lit(contract.feed).alias("table_name"), "c.*"))
    return reduce(DataFrame.unionByName, found)


def publish_silver_release(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Release a changed contract: first without the orders' currency, then with it; report what readers find after each."""
    folder = output or new_run_dir(spark, "silver")
    declared = declared_contracts(spark, tables_dir)
    orders = declared["orders"]
    earlier = declared | {"orders": replace(orders, columns=tuple(c for c in orders.columns if c[0] != "currency"))}
    conformed = conformed_feeds(spark, tables_dir)
    found = []
    for contracts in (earlier, declared):
        release_silver(spark, conformed, contracts, folder)
        found.append(describe_release(spark, contracts, folder).checkpoint())
    return found[0].unionByName(found[1])


def contract_change_impact(spark: SparkSession, tables_dir: str, aliases: Mapping[str, Mapping[str, str]] = ALIASES) -> DataFrame:
    """Show what header aliases would change in the conformed rows of every feed, before they are released.

    Files in which no alias counts give the same rows before and after, so they are conformed once."""
    found = []
    for feed, contract in sorted(declared_contracts(spark, tables_dir).items()):
        files, records = feed_files(spark, tables_dir, feed), feed_records(spark, tables_dir, feed)
        renames = aliases.get(feed, {})
        changed = has_alias(F.col("header"), renames)
        shared, before = (silver(files.where(part), records, contract) for part in (~changed, changed))
        after = silver(with_aliases(files.where(changed), renames), records, contract)
        impact = changed_values(shared, before, after, contract.key, contract.names, tasks_by_records(spark, tables_dir, feed))
        found.append(impact.select(F.lit(feed).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, found)


def refresh_complete_folders(spark: SparkSession, tables_dir: str, output: str | None = None) -> Releases:
    """Rebuild orders bronze, silver and gold from the landing folders that arrived complete, and hold the others back.

    The folders are checked before any record is landed.  All tables are replaced together: ``orders_bronze``,
    ``orders_silver``, ``revenue_by_customer`` and ``held_files``, which names the failing files of each held folder."""
    tables = Releases(spark, output or new_run_dir(spark, "verified-orders"))
    files, records = feed_files(spark, tables_dir, ORDERS.feed), feed_records(spark, tables_dir, ORDERS.feed)
    held = arrival.held_files(read_table(spark, tables_dir, "sent_files"), files, records, ORDERS.feed)
    data, stored = tables.stage({"held_files": held})
    files = files.withColumn("folder", arrival.folder_of(F.col("path"))).join(stored["held_files"], "folder", "left_anti")
    names = landed_names(files.select(F.col("path").alias("relative_path"), "header"), ORDERS.names)
    bronze = bind_records(records, files, names, keep=("path",)).select(F.col("path").alias("source_path"), *names)
    stored |= tables.stage({"orders_bronze": bronze}, data)[1]
    stored |= tables.stage({"orders_silver": silver_from_bronze(stored["orders_bronze"], ORDERS)}, data)[1]
    stored |= tables.stage({"revenue_by_customer": revenue.revenue_by_customer(stored["orders_silver"])}, data)[1]
    tables.switch(data, list(stored))
    return tables


def verified_orders_refresh(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Revenue per customer from the orders of complete landing folders alone, rebuilt through bronze and silver."""
    return refresh_complete_folders(spark, tables_dir, output).read("revenue_by_customer")
