"""Learned and derived views of the feeds: identity clusters, volume anomalies, value
format drift and header-mapping suggestions.

Value formats are compared through a value's *shape*: each run of digits becomes ``9``,
each run of ASCII letters ``a``, other characters stay (``$12.50`` -> ``$9.9``,
``2024-3-5`` -> ``9-9-9``).  Shape distributions are plain group-by counts, so learning
them is one aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.operators.components import connected_components
from feedline.operators.revenue import utc_date


def value_shape(value: Column) -> Column:
    """The whole value's shape: digit runs -> ``9``, ASCII letter runs -> ``a``."""
    digits = F.regexp_replace(value, "[0-9]+", "9")
    return F.regexp_replace(digits, "[A-Za-z]+", "a")


# ---------------------------------------------------------------- identity clusters


def connected_ids(links: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph ``id -- token`` (``id`` int, ``token``
    string): every id labelled with the smallest id reachable through shared tokens.

    Each id is linked to the smallest id of each of its tokens, so a hot token is aggregated and
    never gathered, and the components are found in a logarithmic number of rounds."""
    links = links.select("id", "token")
    smallest = links.groupBy("token").agg(F.min("id").alias("b"))
    found = connected_components(links.join(smallest, "token").select(F.col("id").alias("a"), "b"))
    return found.select(F.col("node").alias("id"), F.col("component").alias("label"))


def identity_clusters(customer_records: DataFrame) -> DataFrame:
    """Customer ids linked through any shared e-mail address (lower-cased; empty ones
    and ones without '@' ignored), as ``customer_id, cluster_id, cluster_size`` for
    clusters of two or more ids."""
    links = customer_records.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("id"), F.lower(F.col("email")).alias("token")
    ).where(F.col("token").isNotNull() & (F.col("token") != "") & F.col("token").contains("@"))
    labels = connected_ids(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("cluster_size") >= 2)
        .select(F.col("id").cast("int").alias("customer_id"), F.col("label").cast("int").alias("cluster_id"), "cluster_size")
    )


# ---------------------------------------------------------------- volume anomalies


def daily_volume(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records per feed and UTC landing day (a stored-twice record once), with every
    day between a feed's first and last landing day present (0 when nothing landed)."""
    per_file = records.dropDuplicates(["file_id", "row_no"]).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    landed = files.select("file_id", "feed", utc_date(F.col("landed_at")).alias("day"))
    per_day = landed.join(per_file, "file_id", "left").groupBy("feed", "day").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("records")
    )
    spans = landed.groupBy("feed").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("feed", F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(per_day, ["feed", "day"], "left").select(
        "feed", "day", F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )


def volume_anomalies(daily: DataFrame, window_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Days whose volume departs from the previous ``window_days`` days by more than
    ``sigmas`` population standard deviations (any change when the deviation is 0).
    Rows start ``window_days`` after a feed's first day.  The window is per feed over
    days, a few hundred rows a year."""
    by_feed = Window.partitionBy("feed").orderBy("day")
    trailing = by_feed.rowsBetween(-window_days, -1)
    scored = daily.select(
        "feed",
        "day",
        "records",
        F.avg("records").over(trailing).alias("baseline_mean"),
        F.stddev_pop("records").over(trailing).alias("baseline_sd"),
        F.min("day").over(Window.partitionBy("feed")).alias("_first"),
    ).where(F.col("day") >= F.date_add("_first", window_days))
    gap = F.abs(F.col("records") - F.col("baseline_mean"))
    anomaly = F.when(F.col("baseline_sd") == 0, gap > 0).otherwise(gap > F.lit(sigmas) * F.col("baseline_sd"))
    return scored.select("feed", "day", "records", "baseline_mean", "baseline_sd", anomaly.alias("anomaly"))


# ---------------------------------------------------------------- value formats


def format_drift(values: DataFrame, files: DataFrame, recent_days: int = 7, min_baseline: int = 100, rare: float = 0.01, flag_share: float = 0.2) -> DataFrame:
    """Flag recently landed files whose values take formats the feed's past files
    rarely used.

    ``values`` is ``file_id, column_name, value`` for one feed.  Files landed in the
    last ``recent_days`` (up to the latest landing) are checked against the shape
    distribution of all earlier files: a value is novel when its shape held under
    ``rare`` of the baseline.  A column is flagged when at least ``flag_share`` of its
    values are novel and the baseline has ``min_baseline`` values."""
    latest = files.agg(F.max("landed_at")).first()[0]
    if latest is None:
        return values.sparkSession.createDataFrame(
            [], "feed string, file_id long, landed_at timestamp, column_name string, values long, novel_values long, novel_share double, top_novel_shape string, drifted boolean"
        )
    cut = F.lit(latest).cast("timestamp") - F.expr(f"INTERVAL {recent_days} DAYS")
    shaped = values.where(F.col("value").isNotNull()).join(files.select("file_id", "feed", "landed_at"), "file_id").withColumn(
        "shape", value_shape(F.col("value"))
    )
    past = shaped.where(F.col("landed_at") < cut)
    recent = shaped.where(F.col("landed_at") >= cut)
    base_shapes = past.groupBy("feed", "column_name", "shape").agg(F.count(F.lit(1)).alias("base_n"))
    base_totals = past.groupBy("feed", "column_name").agg(F.count(F.lit(1)).alias("base_total"))
    per_file = recent.groupBy("feed", "file_id", "landed_at", "column_name", "shape").agg(F.count(F.lit(1)).alias("n"))
    scored = (
        per_file.join(base_shapes, ["feed", "column_name", "shape"], "left")
        .join(base_totals, ["feed", "column_name"], "left")
        .withColumn("base_total", F.coalesce("base_total", F.lit(0)))
        .withColumn(
            "novel",
            F.coalesce(F.col("base_n"), F.lit(0)) < F.lit(rare) * F.col("base_total"),
        )
    )
    out = scored.groupBy("feed", "file_id", "landed_at", "column_name").agg(
        F.sum("n").cast("long").alias("values"),
        F.coalesce(F.sum(F.when(F.col("novel"), F.col("n"))), F.lit(0)).cast("long").alias("novel_values"),
        F.max(F.when(F.col("novel"), F.struct("n", "shape"))).getField("shape").alias("top_novel_shape"),
        F.max("base_total").alias("_base_total"),
    )
    share = F.col("novel_values") / F.col("values")
    return out.select(
        "feed", "file_id", "landed_at", "column_name", "values", "novel_values", share.alias("novel_share"), "top_novel_shape",
        ((F.col("_base_total") >= min_baseline) & (share >= flag_share)).alias("drifted"),
    )


def mapping_suggestions(values: DataFrame, contract_columns: DataFrame) -> DataFrame:
    """For each landed name that is no contract column of its feed, the contract column
    whose values it most resembles.

    ``values``: ``feed, file_id, column_name, value, pos``; ``contract_columns``:
    ``feed, col_no, column_name``.  Score = shape overlap (sum over shapes of the smaller
    of the two shares, 0..1) + 0.5 when the names agree once underscores are dropped +
    0.25 when the position equals the contract column number; ``confidence`` is the
    score over its maximum, 1.75.  Candidates come only from evidence -- an equi-join on
    a shared shape, on the compacted name or on the position -- never from pairing every
    name with every column.  A name with no evidence gets no suggestion (NULL) and
    confidence 0."""
    present = values.where(F.col("value").isNotNull()).withColumn("shape", value_shape(F.col("value")))
    contract = contract_columns.select("feed", F.col("column_name").alias("candidate"), "col_no")
    known_names = contract.select("feed", F.col("candidate").alias("column_name"))
    known = present.join(known_names, ["feed", "column_name"], "left_semi")
    unknown_values = values.join(known_names, ["feed", "column_name"], "left_anti")
    unknown = present.join(known_names, ["feed", "column_name"], "left_anti")

    def shares(df: DataFrame, name: str) -> DataFrame:
        counts = df.groupBy("feed", F.col("column_name").alias(name), "shape").agg(F.count(F.lit(1)).alias("n"))
        totals = counts.groupBy("feed", name).agg(F.sum("n").alias("t"))
        return counts.join(totals, ["feed", name]).select("feed", name, "shape", (F.col("n") / F.col("t")).alias(f"p_{name}"))

    names = unknown_values.groupBy("feed", F.col("column_name").alias("header_name")).agg(
        F.min("pos").alias("pos"), F.count("value").alias("values")
    )
    zero = F.lit(0.0)
    by_shape = (
        shares(unknown, "header_name")
        .join(shares(known, "candidate"), ["feed", "shape"])
        .groupBy("feed", "header_name", "candidate")
        .agg(F.sum(F.least(F.col("p_header_name"), F.col("p_candidate"))).alias("overlap"))
        .select("feed", "header_name", "candidate", "overlap", zero.alias("name_match"), zero.alias("pos_match"))
    )
    compact = F.regexp_replace
    by_name = (
        names.withColumn("_c", compact("header_name", "_", ""))
        .join(contract.withColumn("_c", compact("candidate", "_", "")), ["feed", "_c"])
        .select("feed", "header_name", "candidate", zero.alias("overlap"), F.lit(0.5).alias("name_match"), zero.alias("pos_match"))
    )
    by_position = (
        names.join(contract, (names["feed"] == contract["feed"]) & (names["pos"] == contract["col_no"]))
        .select(names["feed"], "header_name", "candidate", zero.alias("overlap"), zero.alias("name_match"), F.lit(0.25).alias("pos_match"))
    )
    scored = (
        by_shape.unionByName(by_name)
        .unionByName(by_position)
        .groupBy("feed", "header_name", "candidate")
        .agg(F.sum("overlap").alias("overlap"), F.max("name_match").alias("name_match"), F.max("pos_match").alias("pos_match"))
        .withColumn("score", F.col("overlap") + F.col("name_match") + F.col("pos_match"))
    )
    best = scored.groupBy("feed", "header_name").agg(F.max(F.struct("score", "overlap", "candidate")).alias("b"))
    joined = names.join(best, ["feed", "header_name"], "left")
    return joined.select(
        "feed",
        "header_name",
        F.when(F.col("b.score") > 0, F.col("b.candidate")).alias("suggested_column"),
        F.coalesce(F.col("b.score") / 1.75, zero).alias("confidence"),
        F.coalesce(F.col("b.overlap"), zero).alias("shape_overlap"),
        "values",
    )
