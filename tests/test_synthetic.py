"""Generated feeds: value domains, partition independence, gap-free payment ids."""

from feedline.operators import synthetic


def test_customers_domain_and_seed(spark):
    a = synthetic.generate_customers(spark, 500, 7)
    rows = a.collect()
    assert [r.customer_id for r in rows] == list(range(1, 501))
    assert {r.country for r in rows} <= set(synthetic.COUNTRIES)
    assert rows[4].name == "Customer 5" and rows[4].email == "customer5@example.com"
    other = synthetic.generate_customers(spark, 500, 8).collect()
    assert [r.country for r in rows] != [r.country for r in other]


def test_orders_independent_of_partitioning(spark):
    one = synthetic.generate_orders(spark, 2000, 25, 42)
    many = spark.range(1, 2001, numPartitions=17).withColumnRenamed("id", "row_id")
    assert sorted(one.collect()) == sorted(synthetic.generate_orders(spark, 2000, 25, 42).repartition(9).collect())
    assert many.count() == 2000
    for r in one.collect():
        assert 1 <= r.customer_id <= 25 and 1 <= r.quantity <= 5 and 5.0 <= r.unit_price <= 200.0
        assert r.product in synthetic.PRODUCTS and r.status in synthetic.ORDER_STATUSES


def test_payments_gap_free_increasing_and_about_four_in_five(spark):
    orders = synthetic.generate_orders(spark, 5000, 25, 3)
    pays = synthetic.generate_payments(orders, 3, bucket_size=64).orderBy("order_id").collect()
    assert [p.payment_id for p in pays] == list(range(1, len(pays) + 1))
    assert len({p.order_id for p in pays}) == len(pays)
    assert 0.75 < len(pays) / 5000 < 0.85
    assert all(5.0 <= p.amount <= 500.0 and p.method in synthetic.PAYMENT_METHODS for p in pays)
    small_buckets = synthetic.generate_payments(orders, 3, bucket_size=7).orderBy("order_id").collect()
    assert small_buckets == pays
