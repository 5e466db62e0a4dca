"""Tests for skew-safe ranking and join operators against reference implementations."""

import random
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallymill.operators.joins import (
    HotKeys,
    skew_safe_join,
    fan_out_join,
    join_null_safe,
    likely_matches,
)
from tallymill.operators.ranking import exact_medians, number_rows, running_sums
from tests.comparison import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

GROUPS = ["hot"] * 6 + ["cold", "", None]


def make_skewed_rows(count=300):
    rng = random.Random(7)
    return [
        (rng.choice(GROUPS), position, rng.randint(-9, 9)) for position in range(count)
    ]


def test_row_numbers_are_consecutive_across_range_partitions(table):
    values = [value for _, _, value in make_skewed_rows()]
    df = table([(value,) for value in values], "value int").repartition(5)
    expected = [
        (value, row_number)
        for row_number, value in enumerate(sorted(values, reverse=True), start=1)
    ]
    assert_rows(number_rows(df, [F.desc("value")], "slot"), expected, ordered=True)
    assert_rows(number_rows(df.filter("value > 99"), ["value"], "slot"), [])


def test_number_rows_skips_count_for_single_partition(table, monkeypatch):
    df = table([(2,), (None,), (1,), (2,)], "value int").coalesce(1)
    monkeypatch.setattr(
        type(df), "groupBy", lambda *_: pytest.fail("the range was counted")
    )
    expected = [(None, 5), (1, 6), (2, 7), (2, 8)]
    assert_rows(number_rows(df, ["value"], "slot", start=5), expected, ordered=True)
    assert_rows(number_rows(df.filter("value > 99"), ["value"], "slot"), [])


def test_running_sums_continue_across_range_partitions(table):
    rows = make_skewed_rows()
    expected = []
    for group in set(GROUPS):
        group_rows = [row for row in rows if row[0] == group]
        sums = list(accumulate(value for _, _, value in group_rows))
        expected += [
            (*row, running_sum, sums[-1])
            for row, running_sum in zip(group_rows, sums, strict=True)
        ]
    source_df = table(rows, "g string, place int, value int").repartition(5)
    assert_rows(
        running_sums(source_df, ["place"], {"sum": F.col("value")}, ["g"]), expected
    )


def test_medians_are_exact(table):
    rows = [
        *make_skewed_rows(),
        ("pair", 0, 1),
        ("pair", 0, 2),
        ("pair", 0, None),
        ("one", 0, 5),
    ]
    expected = [
        (
            group,
            float(
                statistics.median(v for g, _, v in rows if g == group and v is not None)
            ),
        )
        for group in {row[0] for row in rows}
    ]
    source_df = table([*rows, ("unknown", 0, None)], "g string, place int, value int")
    assert_rows(exact_medians(source_df, ["g"], "value", "median"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(table, how):
    facts_df = table(make_skewed_rows(), "g string, place int, value int")
    lookup_df = table(
        [("hot", 1), ("hot", 1), ("", 2), (None, 3), ("other", 4)], "g string, tag int"
    )
    assert_rows(
        skew_safe_join(facts_df, lookup_df, "g", how),
        collect_rows(facts_df.join(lookup_df, "g", how)),
    )


def test_fan_out_join_matches_regular_join(table):
    left_df = table(make_skewed_rows(40), "g string, place int, value int")
    right_df = left_df.toDF("g", "other_place", "other_value")
    assert_rows(
        fan_out_join(left_df, right_df, "g"), collect_rows(left_df.join(right_df, "g"))
    )


def test_salting_distributes_identical_rows_of_hot_key(spark):
    duplicates_df = spark.range(4_000, numPartitions=40).select(F.lit(1).alias("key"))
    salt_counts = Counter(
        salt
        for _, salt in collect_rows(
            HotKeys.find(duplicates_df, "key").deal(duplicates_df)
        )
    )
    assert max(salt_counts.values()) <= 1_000


def test_salt_count_scales_with_hot_key_row_count(spark):
    # 1,500 keys with 10 rows each, one key with 30 rows and one with 5.
    key_expr = F.expr(
        "CASE WHEN id < 15000 THEN id % 1500 WHEN id < 15030 THEN -1 ELSE -2 END"
    )
    facts_df = spark.range(15_035).select(key_expr.alias("key"))
    replica_counts_df = (
        HotKeys.find(facts_df, "key").copy(facts_df.distinct()).groupBy("key").count()
    )
    assert_rows(
        replica_counts_df, [(-2, 1), (-1, 6), *((key, 2) for key in range(1_500))]
    )


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id", "if(id % 3 = 0, NULL, 'x') AS tag")
    candidates_df = likely_matches(df, df.filter("id % 10 = 0"))
    assert candidates_df.filter("id % 10 = 0").count() == 20_000
    assert candidates_df.count() < 20_100


def test_null_safe_join_matches_null_keys(table):
    left_df = table([(None, 1, "a"), ("x", None, "b")], "g string, n int, tag string")
    right_df = table([(None, 1, 10), ("x", 2, 20)], "g string, n int, value int")
    joined_df = join_null_safe(left_df, right_df, ["g", "n"], "left")
    assert_rows(joined_df, [(None, 1, "a", 10), ("x", None, "b", None)])
