"""Tests for the Bloom filter and the parsing it avoids. All handles and pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from creatorloom.operators import bloom
from creatorloom.operators.staging import staged
from creatorloom.plans.discovery import matching
from creatorloom.plans.discovery.roster import prefilter_by_roster
from creatorloom.sources import inputs
from tests.support.tables import (
    assert_same_rows,
    final_plan,
    collect_rows,
    sum_operator_metric,
)
from tests.support.work import work_done


def make_roster_df(spark, size: int):
    return spark.range(size).selectExpr("concat(' @Member', id) AS x_username")


def make_deliveries_df(spark, prefix: str, count: int):
    return spark.range(count).selectExpr(f"concat('{prefix}', id) AS requested_handle")


@pytest.mark.parametrize("size", [2_000, 1_000_000])
def test_no_false_negatives_and_under_one_percent_false_positives(spark, size):
    roster_df = make_roster_df(spark, size)
    assert (
        prefilter_by_roster(
            make_deliveries_df(spark, "MEMBER", size), roster_df, "x"
        ).count()
        == size
    )
    false_positives_df = prefilter_by_roster(
        make_deliveries_df(spark, "stranger", 100_000), roster_df, "x"
    )
    num_blocks = sum_operator_metric(
        false_positives_df, "BroadcastExchange", "numOutputRows"
    )
    assert num_blocks * 512 == pytest.approx(size * bloom.BITS_PER_KEY, rel=0.02)
    assert (
        false_positives_df.columns == ["requested_handle"]
        and 0 < len(false_positives_df.collect()) < 1_000
    )


def test_oversized_filter_is_not_broadcast(spark, monkeypatch, caplog):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 1024)
    result_df = prefilter_by_roster(
        make_deliveries_df(spark, "stranger", 10), make_roster_df(spark, 2_000), "x"
    )
    assert "Broadcast" not in final_plan(result_df) and result_df.count() == 10
    assert "too many" in caplog.text


def test_empty_roster_filters_out_all_rows(spark):
    assert prefilter_by_roster(
        make_deliveries_df(spark, "stranger", 10), make_roster_df(spark, 0), "x"
    ).isEmpty()


def test_repeatedly_fetched_handle_is_parsed_about_once(spread_spark, monkeypatch):
    pages_df = spread_spark.range(20_000).selectExpr(
        "id AS seq",
        f"'{matching.X_PROFILE}' AS kind",
        "concat('handle', id % 20) AS requested_handle",
        "timestamp_seconds(20000 - id) AS fetched_at",
        "IF(id < 20, 429, 200) AS http_status",
        "concat('<span>@page', id, '</span>', sha2(string(id), 512)) AS html",
    )
    parse_calls = spread_spark.sparkContext.accumulator(0)
    extract_handle = matching._extract_x_handle

    @F.udf("string", useArrow=False)
    def count_call(_html: str) -> str:
        parse_calls.add(1)
        return ""

    readers = {
        matching.X_PROFILE: lambda *args: F.concat(
            extract_handle(*args), count_call("html")
        )
    }
    monkeypatch.setattr(matching, "_READERS", readers)
    pages_df = staged(pages_df)
    with work_done(spread_spark) as metrics:
        names = dict(
            matching.extract_lookup_names(pages_df, [matching.X_PROFILE]).collect()
        )
    assert names == {f"handle{i}": f"page{20 + i}" for i in range(20)}
    assert 20 <= parse_calls.value <= 30 and metrics.bytes_shuffled < 50_000


def test_multi_pass_page_selection_matches_single_pass(spark, awkward_dir, monkeypatch):
    pages_df = inputs.LOOKUP_PAGES.read(spark, awkward_dir)
    single_pass_rows = collect_rows(matching.find_platform_matches(pages_df))
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 24)
    multi_pass_df = matching.find_platform_matches(pages_df)
    assert len({file.rpartition("/")[0] for file in multi_pass_df.inputFiles()}) > 3
    assert_same_rows(collect_rows(multi_pass_df), single_pass_rows)


@pytest.mark.parametrize(
    "count", [1, 400, 10**9], ids=["overfull", "fitting", "no filter"]
)
def test_bloom_anti_join_matches_left_anti_join_for_any_filter_size(
    spread_spark, count
):
    columns = "id", "nullif(id % 500, 7) AS left", "string(id % 3) AS right"
    df = spread_spark.range(3_000).selectExpr(*columns)
    keys_df = df.filter("id % 1500 < 200").select("right", "left")
    expected_df = df.join(keys_df, keys_df.columns, "left_anti").select(df.columns)
    assert_same_rows(
        collect_rows(bloom.bloom_anti_join(df, keys_df, count)),
        collect_rows(expected_df),
    )
