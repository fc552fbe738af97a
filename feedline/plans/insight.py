"""Jobs that learn from the landed feeds: identity clusters, volume anomalies, value
format drift, header-mapping suggestions, and conforming every declared feed from its
declaration alone.  Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.contracts import CUSTOMERS
from feedline.operators import insight, profile
from feedline.operators.proposal import propose_contract
from feedline.operators.silver import silver
from feedline.plans.audit import FEEDS, declared_contracts, union_all
from feedline.plans.retail import typed_feed_records
from feedline.sources.landed import feed_files, feed_records, read_table


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids linked through shared e-mail addresses, grouped into clusters of two or more ids."""
    return insight.identity_clusters(typed_feed_records(spark, tables_dir, CUSTOMERS))


def feed_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing days whose record volume departs from the previous four weeks by more than three standard deviations."""
    daily = union_all(
        [insight.daily_volume(feed_records(spark, tables_dir, c.feed), feed_files(spark, tables_dir, c.feed)) for c in FEEDS]
    )
    return insight.volume_anomalies(daily)


def _named_values(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return profile.named_values(feed_records(spark, tables_dir, feed), feed_files(spark, tables_dir, feed)).withColumn(
        "feed", F.lit(feed)
    )


def value_format_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recently landed file and column: share of values in formats the feed's
    earlier files rarely used, and whether that amounts to drift."""
    return union_all(
        [
            insight.format_drift(_named_values(spark, tables_dir, c.feed).select("file_id", "column_name", "value"), feed_files(spark, tables_dir, c.feed))
            for c in FEEDS
        ]
    )


def header_mapping_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each landed name that is no contract column, the contract column its values most resemble, with a confidence."""
    values = union_all([_named_values(spark, tables_dir, c.feed) for c in FEEDS])
    contract = read_table(spark, tables_dir, "feed_columns").select("feed", "col_no", "column_name").dropDuplicates(["feed", "col_no"])
    return insight.mapping_suggestions(values, contract)


def contract_driven_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform every feed declared in ``feed_columns`` whose record table is present,
    using nothing but its declaration (a new feed needs no code).  Feeds differ in columns, so rows come out in one long
    form: ``feed, key_value`` (the key as text) and ``values`` (column -> text)."""
    frames = []
    for feed, contract in sorted(declared_contracts(spark, tables_dir).items()):
        rows = silver(feed_files(spark, tables_dir, feed), feed_records(spark, tables_dir, feed), contract)
        values = F.create_map(*[x for n in contract.names for x in (F.lit(n), profile.as_text(F.col(n), contract.type_of(n)))])
        frames.append(
            rows.select(F.lit(feed).alias("feed"), F.col(contract.key).cast("string").alias("key_value"), values.alias("values"))
        )
    return union_all(frames)


def feed_contract_proposal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose a contract for every landed feed, partners' included: the columns its files carry and the type of their values."""
    own = [propose_contract(feed_files(spark, tables_dir, c.feed), feed_records(spark, tables_dir, c.feed)) for c in FEEDS]
    partners = propose_contract(*[read_table(spark, tables_dir, name) for name in ("partner_files", "partner_rows")])
    return union_all([*own, partners])
