"""Results that involve instants do not depend on the session time zone."""

from pyspark.sql import functions as F

from feedline.plans import audit, retail


def summary(spark, tables_dir):
    paid = retail.payments_silver(spark, tables_dir).agg(F.sum(F.unix_seconds("paid_at")), F.count("paid_at")).first()
    days = retail.payments_by_method_day(spark, tables_dir).agg(F.sum(F.unix_date("day")), F.sum("payments")).first()
    late = audit.late_orders(spark, tables_dir).agg(F.count(F.lit(1)), F.sum("days_late")).first()
    text = audit.column_profile(spark, tables_dir).where("column_name = 'paid_at'").select("min_value", "max_value").first()
    return tuple(paid), tuple(days), tuple(late), tuple(text)


def test_same_results_in_any_session_time_zone(spark, tables_dir):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = summary(spark, tables_dir)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert summary(spark, tables_dir) == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
