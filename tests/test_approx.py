"""Approximate and learned jobs on the landed sample, checked against exact answers."""

import collections
import datetime as dt
import statistics

from pyspark.sql import functions as F

from feedline.contracts import CUSTOMERS, ORDERS
from feedline.plans import audit, insight
from feedline.plans.retail import silver_rows, typed_feed_records


def test_distinct_customers_within_five_percent(spark, tables_dir):
    exact = {
        r.month: (r.orders, r.customers)
        for r in silver_rows(spark, tables_dir, ORDERS)
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"))
        .collect()
    }
    got = {r.month: r for r in audit.approx_distinct_customers_by_month(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for month, (orders, customers) in exact.items():
        assert got[month].orders == orders
        assert abs(got[month].customers_estimate - customers) <= 0.05 * customers


def test_order_value_quantiles_within_one_percent_rank(spark, tables_dir):
    lines = (
        silver_rows(spark, tables_dir, ORDERS)
        .where("quantity IS NOT NULL AND unit_price IS NOT NULL AND order_date IS NOT NULL")
        .select(F.trunc("order_date", "month").alias("month"), (F.col("quantity") * F.col("unit_price")).alias("v"))
        .collect()
    )
    by_month = collections.defaultdict(list)
    for r in lines:
        by_month[r.month].append(r.v)
    for row in audit.approx_order_value_quantiles(spark, tables_dir).collect():
        values = sorted(by_month[row.month])
        n = len(values)
        assert row.lines == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_top_products_meet_the_heavy_hitter_bounds(spark, tables_dir):
    silver = silver_rows(spark, tables_dir, ORDERS)
    n = silver.count()
    exact = {r["product"]: r["count"] for r in silver.where("product IS NOT NULL").groupBy("product").count().collect()}
    got = {r.product: r.estimated_orders for r in audit.approx_top_products(spark, tables_dir).collect()}
    for product, count in exact.items():
        if count >= 0.011 * n:
            assert product in got
        if count < 0.009 * n:
            assert product not in got
    for product, estimate in got.items():
        assert abs(estimate - exact[product]) <= 0.001 * n


def test_column_profile_counts_exact_and_distinct_close(spark, tables_dir):
    from feedline.operators.profile import named_values

    for feed in ("orders", "customers", "payments"):
        files = spark.read.parquet(f"{tables_dir}/feed_files.parquet").where(F.col("feed") == feed)
        table = {"orders": "order_rows", "customers": "customer_rows", "payments": "payment_rows"}[feed]
        values = named_values(spark.read.parquet(f"{tables_dir}/{table}.parquet"), files)
        exact = {
            r.column_name: r
            for r in values.groupBy("column_name").agg(
                F.count(F.lit(1)).alias("records"), F.count("value").alias("non_null"),
                F.max(F.length("value")).alias("max_chars"), F.count_distinct("value").alias("distinct"),
            ).collect()
        }
        got = {r.column_name: r for r in audit.approx_column_profile(spark, tables_dir).where(F.col("feed") == feed).collect()}
        assert set(got) == set(exact)
        for name, e in exact.items():
            g = got[name]
            assert (g.records, g.non_null, g.max_chars) == (e.records, e.non_null, e.max_chars)
            assert abs(g.distinct_estimate - e.distinct) <= 0.05 * e.distinct


def test_volume_anomalies_match_a_direct_computation(spark, tables_dir):
    got = {(r.feed, r.day): r for r in insight.feed_volume_anomalies(spark, tables_dir).collect()}
    for feed, table in (("orders", "order_rows"), ("customers", "customer_rows"), ("payments", "payment_rows")):
        per_file = dict(
            spark.read.parquet(f"{tables_dir}/{table}.parquet").dropDuplicates(["file_id", "row_no"]).groupBy("file_id").count().collect()
        )
        landed = spark.read.parquet(f"{tables_dir}/feed_files.parquet").where(F.col("feed") == feed).select(
            "file_id", F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int")).alias("day")
        ).collect()
        daily = collections.Counter()
        for r in landed:
            daily[r.day] += per_file.get(r.file_id, 0)
        first, last = min(daily), max(daily)
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        series = [daily.get(d, 0) for d in days]
        for i in range(28, len(days)):
            window = series[i - 28:i]
            mean, sd = statistics.fmean(window), statistics.pstdev(window)
            row = got[(feed, days[i])]
            assert row.records == series[i]
            assert abs(row.baseline_mean - mean) < 1e-9 and abs(row.baseline_sd - sd) < 1e-6
            gap = abs(series[i] - mean)
            assert row.anomaly == (gap > 0 if sd == 0 else gap > 3 * sd)
        assert sum(1 for k in got if k[0] == feed) == max(len(days) - 28, 0)


def test_identity_clusters_on_landed_customers(spark, tables_dir):
    records = typed_feed_records(spark, tables_dir, CUSTOMERS).where("customer_id IS NOT NULL").select("customer_id", "email").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in records:
        find(r.customer_id)
        email = (r.email or "").lower()
        if email and "@" in email:
            if email in owner:
                a, b = find(owner[email]), find(r.customer_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[email] = r.customer_id
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    expected = {x: (root, len(m)) for root, m in groups.items() if len(m) >= 2 for x in m}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in insight.customer_identity_clusters(spark, tables_dir).collect()}
    assert got == expected and got
