"""Test that sketch-based estimates stay within their error bounds relative to the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql.functions import col, when

from auditloom.functions.times import DayRange
from auditloom.investigations import deliveries, estimates
from auditloom.investigations import queries as investigations
from auditloom.plans import queries as plans
from tests.by_hand import get_identity_field
from tests.made_up import read_rows


def group_rows(rows: list[dict], key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def assert_approx_distinct_count(estimate: int, values) -> None:
    exact = len(set(values) - {None})
    assert abs(estimate - exact) <= (max(0.1 * exact, 2) if exact else 0)


def assert_period_metrics(metrics, rows: list[dict]) -> None:
    assert metrics.event_count == len(rows)
    assert_approx_distinct_count(
        metrics.approx_ips, (row["source_ip_address"] for row in rows)
    )
    assert_approx_distinct_count(
        metrics.approx_keys, (get_identity_field(row, "accessKeyId") for row in rows)
    )


def test_service_usage(spark, data_dir):
    rows_by_service = group_rows(
        read_rows(data_dir, "audit_records"), lambda row: row["event_source"]
    )
    result = investigations.approx_service_usage(spark, data_dir).collect()
    assert Counter(metrics.event_source for metrics in result) == Counter(
        rows_by_service.keys()
    )
    for metrics in result:
        assert_period_metrics(metrics, rows_by_service[metrics.event_source])
        assert_approx_distinct_count(
            metrics.approx_users,
            (
                get_identity_field(row, "userName")
                for row in rows_by_service[metrics.event_source]
            ),
        )


def test_rolling_and_custom_period_estimates_from_stored_sketches(
    spark, data_dir, tmp_path
):
    timestamped_rows = [
        row for row in read_rows(data_dir, "audit_records") if row["event_time"]
    ]
    rows_by_region_day = group_rows(
        timestamped_rows, lambda row: (row["aws_region"], row["event_time"].date())
    )

    def get_period_rows(region, end_date, num_days: int) -> list[dict]:
        return [
            row
            for offset in range(num_days)
            for row in rows_by_region_day.get(
                (region, end_date - timedelta(days=offset)), []
            )
        ]

    result = plans.rolling_distinct_sources(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    assert Counter(
        (metrics.aws_region, metrics.event_date) for metrics in result
    ) == Counter(rows_by_region_day.keys())
    for metrics in result:
        assert_period_metrics(
            metrics, get_period_rows(metrics.aws_region, metrics.event_date, 7)
        )

    date_range = DayRange.of("2025-07-12", "2025-07-25")
    for metrics in estimates.period_estimates(
        spark.read.parquet(str(tmp_path / "daily_sketches")), date_range
    ).collect():
        assert_period_metrics(
            metrics, get_period_rows(metrics.aws_region, date_range.end, 14)
        )


def assert_heavy_hitters(result, counts: Counter) -> None:
    total = counts.total()
    rows_by_ip = {row.source_ip_address: row for row in result}
    assert len(rows_by_ip) == len(result)
    assert {
        address for address, count in counts.items() if count >= 0.005 * total
    } <= rows_by_ip.keys()
    for address, row in rows_by_ip.items():
        assert row.total_events == total
        assert (
            counts[address] >= 0.0025 * total
            and abs(row.approx_count - counts[address]) <= 0.001 * total
        )


def test_heavy_hitter_ips(spark, data_dir):
    addresses = (
        row["source_ip_address"] for row in read_rows(data_dir, "audit_records")
    )
    counts = Counter(address for address in addresses if address is not None)
    assert_heavy_hitters(
        investigations.approx_heavy_source_ips(spark, data_dir).collect(), counts
    )


def test_heavy_hitter_ips_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    address = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 200 == 1, -2)
        .when(row_id % 500 == 2, -3)
        .otherwise(row_id)
    )
    events_df = spark.range(600_000, numPartitions=6).select(
        address.cast("string").alias("source_ip_address")
    )
    counts = Counter(events_df.toArrow()["source_ip_address"].to_pylist())
    assert_heavy_hitters(estimates.heavy_hitter_ips(events_df, 0.005).collect(), counts)
    assert_heavy_hitters(
        estimates.heavy_hitter_ips(events_df.repartition(3), 0.005).collect(), counts
    )


def test_lag_quantiles(spark, data_dir):
    timestamped_rows = [
        row for row in read_rows(data_dir, "audit_records") if row["event_time"]
    ]
    rows_by_region = group_rows(timestamped_rows, lambda row: row["aws_region"])
    result = investigations.delivery_lag_quantiles(spark, data_dir).collect()
    assert Counter(metrics.aws_region for metrics in result) == Counter(
        rows_by_region.keys()
    )
    for metrics in result:
        one_second = timedelta(seconds=1)
        lags = sorted(
            (row["delivered_at"] - row["event_time"]) // one_second
            for row in rows_by_region[metrics.aws_region]
        )
        assert (metrics.event_count, metrics.max_lag) == (len(lags), lags[-1])
        for name, quantile in deliveries.LAG_QUANTILES.items():
            ranks = range(
                bisect_left(lags, metrics[name]) + 1,
                bisect_right(lags, metrics[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(lags)) <= 0.002 * len(lags) + 1
                for rank in ranks
            )
