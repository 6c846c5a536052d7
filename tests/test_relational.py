"""SQL over DataFrames and the small per-group operators."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from feedlens.operators import relational as Rl
from feedlens.sources.tables import read_stored


def test_sql_over_buckets_ages_like_the_column_function(spark):
    users = spark.createDataFrame([(1, 18), (2, 30), (3, 50), (4, 70), (5, None)], "ind bigint, age bigint")
    out = Rl.sql_over(
        spark,
        """
        SELECT ind, CASE WHEN age BETWEEN 18 AND 24 THEN '18-24'
                         WHEN age BETWEEN 25 AND 35 THEN '25-35'
                         WHEN age BETWEEN 36 AND 50 THEN '36-50'
                         ELSE '50+' END AS age_group
        FROM {people}
        """,
        people=users,
    )
    assert dict(out.collect()) == {1: "18-24", 2: "25-35", 3: "36-50", 4: "50+", 5: "50+"}


def test_count_and_max_by_group_keep_null_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 5), (None, None)], "k string, v int")
    assert Counter(tuple(r) for r in Rl.count_by(df, ["k"], "v").collect()) == Counter({("a", 1): 1, (None, 1): 1})
    assert Counter(tuple(r) for r in Rl.max_by_group(df, ["k"], "v").collect()) == Counter({("a", 1): 1, (None, 5): 1})


def test_filter_years_and_read_stored(spark, scratch):
    times = [dt.datetime(2014, 12, 31, 23, 59, 59), dt.datetime(2015, 1, 1), dt.datetime(2020, 12, 31, 23, 59, 59), dt.datetime(2021, 1, 1), None]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    df.write.parquet(f"{scratch}/t")
    kept = Rl.filter_years(read_stored(spark, f"{scratch}/t"), "t", 2015, 2020).count()
    assert kept == 2
