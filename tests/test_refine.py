"""Refined tables equal their reference SQL on the stored data sets."""

import pytest
from reference_sql import assert_same, duck

from lakegate.jobs import refined

TABLES = ["silver_collectors", "silver_shops", "silver_cards", "silver_orders",
          "silver_order_items", "silver_payments", "stg_users", "stg_transactions",
          "stg_reviews"]


@pytest.mark.parametrize("name", TABLES)
def test_refined_small(spark, small_root, name):
    df = getattr(refined, name)(spark, small_root)
    assert_same(df, duck(small_root), getattr(refined, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", TABLES)
def test_refined_odd_rows(spark, odd_root, name):
    df = getattr(refined, name)(spark, odd_root)
    assert_same(df, duck(odd_root), getattr(refined, name.upper() + "_SQL"))


def test_dedupe_ignores_storage_order(spark, small_root):
    from lakegate.plans.layers import Marketplace
    from lakegate.sources.tables import read_table
    from lakegate.specs import COLLECTORS
    bronze = read_table(spark, small_root, "bronze_collectors")
    shuffled = bronze.repartition(7).sortWithinPartitions("handle")
    a = Marketplace(spark, small_root).silver(COLLECTORS).collect()
    b = Marketplace(spark, None, overrides={"collectors": shuffled}).silver(COLLECTORS).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_replayed_file_leaves_silver_unchanged(spark, small_root):
    from pyspark.sql import functions as F

    from lakegate.plans.layers import Marketplace
    from lakegate.sources.tables import read_table
    from lakegate.specs import SHOPS
    bronze = read_table(spark, small_root, "bronze_shops")
    replay = bronze.withColumn("_loaded_at", F.col("_loaded_at") + F.expr("INTERVAL 1 DAY"))
    a = Marketplace(spark, None, overrides={"shops": bronze}).silver(SHOPS).collect()
    b = Marketplace(spark, None, overrides={"shops": bronze.unionByName(replay)}).silver(SHOPS)
    assert sorted(a, key=repr) == sorted(b.collect(), key=repr)
