"""Hand-derived answers of every analytics question on the golden table."""

from __future__ import annotations

from collections import Counter

import pytest

from feedlens import queries as Q

from .fixtures import write_golden


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return write_golden(str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_join_sizes_keep_every_pairing(spark, golden):
    j1 = Q.posts_with_geo(spark, golden)
    j2 = Q.posts_with_geo_and_users(spark, golden)
    assert j1.count() == 9
    assert j2.count() == 13
    assert j1.where("ind = 6").count() == 4
    assert j2.where("ind = 6").count() == 8
    assert j1.where("ind = 7").count() == 0


def test_dedup_join_counts_each_distinct_row_once(spark, golden):
    assert Q.posts_with_geo_and_users_dedup(spark, golden).count() == 6


EXPECTED = {
    "category_counts_by_country": [
        ("Chile", "art", 2),
        ("Chile", "diy", 1),
        ("Kenya", "diy", 4),
        ("Peru", "travel", 1),
        (None, None, 0),
    ],
    "top_category_by_country": [("Chile", "art", 2), ("Kenya", "diy", 4), ("Peru", "travel", 1), (None, None, 0)],
    "category_counts_by_year": [("art", 2018, 1), ("diy", 2020, 4), (None, 2020, 0), ("art", 2022, 1)],
    "top_posters_by_country": [("Chile", "ann", 25000), ("Chile", "bob", 25000), ("Kenya", "fay", 300), (None, "eve", 1)],
    "countries_by_max_followers": [("Chile", 25000), ("Kenya", 300), (None, 1)],
    "top_country_by_followers": [("Chile", 25000)],
    "top_category_by_age_group": [("18-24", "art", 2), ("25-35", "diy", 1), ("36-50", "travel", 1), ("50+", "diy", 8)],
    "median_followers_by_age_group": [("18-24", 25000), ("25-35", None), ("36-50", None), ("50+", 300)],
    "users_joined_by_year": [(2015, 1), (2016, 1), (2017, 8), (2020, 1)],
    "median_followers_by_join_year": [(2015, 25000), (2016, 1), (2017, 300), (2020, 25000)],
    "median_followers_by_age_and_join_year": [
        ("18-24", 2015, 25000),
        ("18-24", 2020, 25000),
        ("36-50", 2016, None),
        ("50+", 2016, 1),
        ("50+", 2017, 300),
    ],
}


@pytest.mark.parametrize("name", list(EXPECTED))
def test_golden_answers(spark, golden, name):
    assert rows(getattr(Q, name)(spark, golden)) == Counter(EXPECTED[name])


def test_sorted_results_come_in_order(spark, golden):
    countries = [r.country for r in Q.category_counts_by_country(spark, golden).collect()]
    assert countries[0] is None and countries[1:] == sorted(countries[1:])
    maxima = [r.max_follower_count for r in Q.countries_by_max_followers(spark, golden).collect()]
    assert maxima == sorted(maxima, reverse=True)
    groups = [r.age_group for r in Q.median_followers_by_age_group(spark, golden).collect()]
    assert groups == sorted(groups)
    pairs = [(r.age_group, r.post_year) for r in Q.median_followers_by_age_and_join_year(spark, golden).collect()]
    assert pairs == sorted(pairs)
    years = [r.year for r in Q.category_counts_by_year(spark, golden).collect()]
    assert years == sorted(years)
