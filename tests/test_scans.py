"""Tests that ordered scans and group aggregates return the same rows regardless of how hot keys are partitioned."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tapledger import (
    attribute_by_interval,
    attribute_by_sequence,
    prepare_clicks,
    purchase_projection,
)
from tapledger.plans import hot_keys, joins
from tapledger.plans.components import connected_components
from tapledger.plans.hot_keys import HOT_KEY_ROWS_CONF, find_hot_keys
from tapledger.plans.joins import LookupTable, with_group_aggregates
from tapledger.plans.running import (
    Lead,
    LastNonNull,
    Lag,
    RunningCount,
    RunningMax,
    RunningSum,
    PartitionSum,
)
from tapledger.plans.scans import scan_by_key, scan_table
from tapledger.plans.slices import SLICE, with_minute_slice
from tapledger.schemas import SESSION_ATTRIBUTION_SCHEMA
from tapledger.sources.tables import read_clickstream
from tests.compare import assert_rows_equal, collect_rows
from tests.settings import session_setting
from tests.stories import (
    START,
    time_at,
    make_event,
    create_events_df,
    create_ledger_df,
    parse_events,
    table,
)

SCHEMA = "key string, eventTime timestamp, id int, amount int, note string"


def generate_rows() -> list[tuple]:
    rng = random.Random(5)
    return [
        (
            rng.choice(["hot", "hot", "hot", None, None, "a", "b", f"single{row_id}"]),
            (
                None
                if rng.random() < 0.05
                else time_at(seconds=rng.randrange(-300, 1500, 20))
            ),
            row_id,
            rng.randrange(-9, 10),
            rng.choice([None] * 12 + ["x", "y", "z"]),
        )
        for row_id in range(400)
    ]


def compute_expected_scan(rows: list[tuple]) -> list[tuple]:
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] or time_at(days=-1), row[2])):
        rows_by_key[row[0]].append(row)
    expected = []
    for key_rows in rows_by_key.values():
        notes, running_sums = [row[4] for row in key_rows], list(
            accumulate(row[3] for row in key_rows)
        )
        for i, row in enumerate(key_rows):
            seen_notes = [note for note in notes[: i + 1] if note]
            lag_and_lead = [None, *notes][i], [*notes, None][i + 1]
            last_non_null = seen_notes[-1] if seen_notes else None
            expected.append(
                (
                    *row,
                    i + 1,
                    running_sums[i],
                    running_sums[-1],
                    max(seen_notes, default=None),
                    last_non_null,
                    *lag_and_lead,
                )
            )
    return expected


def test_running_values_match_reference_implementation(spark, slicing):
    def add_running_values(df, scan):
        amount, note = col("amount"), col("note")
        return scan(
            df,
            ["eventTime", "id"],
            place=RunningCount(),
            running=RunningSum(amount),
            total=PartitionSum(amount),
            greatest=RunningMax(note),
            latest=LastNonNull(note),
            before=Lag(note),
            after=Lead(note),
        )

    rows = generate_rows()
    assert_rows_equal(
        scan_by_key(table(spark, SCHEMA, rows), "key", add_running_values),
        compute_expected_scan(rows),
    )


def test_scan_table_follows_global_order(spark, slicing):
    scanned_df = scan_table(
        spark.range(200), [desc("id")], running=RunningSum(col("id"))
    )
    assert_rows_equal(
        scanned_df, [(row_id, sum(range(row_id, 200))) for row_id in range(200)]
    )


def test_slicing_settings_cover_each_slice_type(spark, messy_data, slicing):
    def get_slice_types(df, key) -> set[str]:
        sliced_df = with_minute_slice(df, "eventTime")
        hot_key_info = find_hot_keys(sliced_df, key, within=SLICE)
        if hot_key_info is None:
            return set()
        slice_type_col = (
            lit("minute")
            if hot_key_info.crowded is None
            else when(hot_key_info.crowded, "range").otherwise("minute")
        )
        return {
            slice_type
            for slice_type, in collect_rows(
                sliced_df.filter(hot_key_info.matches).select(slice_type_col)
            )
        }

    generated_slice_types = get_slice_types(
        table(spark, SCHEMA, generate_rows()), "key"
    )
    clickstream_slice_types = get_slice_types(
        read_clickstream(spark, messy_data), "userId"
    )
    assert (
        generated_slice_types
        == {"whole": set(), "by_minute": {"minute"}, "by_range": {"range"}}[slicing]
    )
    assert clickstream_slice_types == (
        set() if slicing == "whole" else {"minute", "range"}
    )


@pytest.mark.parametrize("seconds_apart", [1, 0], ids=["steady", "identical"])
def test_hot_key_is_split_across_tasks(spark, seconds_apart):
    df = spark.range(450_000, numPartitions=16).select(
        when(col("id") % 3 == 0, "guest")
        .otherwise(col("id").cast("string"))
        .alias("key"),
        timestamp_seconds(col("id") * seconds_apart).alias("eventTime"),
    )
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        numbered_df = scan_by_key(
            df,
            "key",
            lambda subset_df, scan: scan(
                subset_df, ["eventTime"], place=RunningCount()
            ),
        )
        hot_key_df = numbered_df.withColumn("task", spark_partition_id()).filter(
            col("key") == "guest"
        )
        task_stats = collect_rows(
            hot_key_df.groupBy("task").agg(F.count("*"), F.sum("place"))
        )
    assert max(count for _, count, _ in task_stats) <= 150_000 / 4
    assert sum(total for _, _, total in task_stats) == sum(range(150_001))


def test_large_key_is_not_hot_when_it_fits_in_one_shuffle_partition(spark):
    df = spark.range(2_000_000).select(greatest("id", lit(200_000)).alias("key"))
    assert find_hot_keys(df, "key") is None
    with session_setting(spark, "spark.sql.shuffle.partitions", "64"):
        assert df.filter(find_hot_keys(df, "key").matches).count() == 200_001


def test_key_exceeding_task_row_limit_is_hot_regardless_of_table_size(spark):
    df = spark.range(9_000_000).select(greatest("id", lit(900_000)).alias("key"))
    assert df.filter(find_hot_keys(df, "key").matches).count() == 900_001


def test_scan_partition_count_scales_with_table_size(spark):
    df = spark.range(2_400_000).select(
        (col("id") % 9_973).alias("key"), col("id").alias("step")
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", "2"):
        numbered_df = scan_by_key(
            df,
            "key",
            lambda subset_df, scan: scan(subset_df, ["step"], place=RunningCount()),
            time=None,
        )
        partition_sizes = count_rows_per_partition(
            numbered_df.filter(col("place") == floor(col("step") / 9_973) + 1)
        )
    assert sum(partition_sizes) == 2_400_000 and max(partition_sizes) <= 500_000


def test_range_count_scales_with_hot_key_size(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 5_000)
    df = spark.range(40_000).select(lit("guest").alias("key"), col("id").alias("step"))
    with session_setting(spark, "spark.sql.shuffle.partitions", "1"), session_setting(
        spark, HOT_KEY_ROWS_CONF, "1000"
    ):
        numbered_df = scan_by_key(
            df,
            "key",
            lambda subset_df, scan: scan(subset_df, ["step"], place=RunningCount()),
            time=None,
        )
        partition_sizes = count_rows_per_partition(
            numbered_df.filter(col("place") == col("step") + 1)
        )
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 10_000


@pytest.mark.parametrize("max_listed", [10, 2])
def test_group_aggregates_cover_all_rows_regardless_of_hot_key_list_limit(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(hot_keys, "MAX_LISTED_KEYS", max_listed)
    rows = [(key, value) for key in range(1, 7) for value in range(key)]
    with session_setting(spark, HOT_KEY_ROWS_CONF, "2"):
        df = table(spark, "key int, value int", rows)
        assert find_hot_keys(df, "key").listed == (max_listed == 10)
        assert_rows_equal(
            with_group_aggregates(df, "key", size=F.count("*")),
            [(*row, row[0]) for row in rows],
        )


@pytest.mark.parametrize("max_broadcast_bytes", [10**9, 0])
def test_lookup_join_keeps_hot_key_distributed_regardless_of_broadcast_limit(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    df = spark.range(900, numPartitions=6).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.range(0, 900, 2).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    with (
        session_setting(spark, HOT_KEY_ROWS_CONF, "100"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        joined_df = LookupTable(lookup_df, "key").join(df, "left")
        assert_rows_equal(joined_df, df.join(lookup_df, "key", "left"))
        assert (
            len(
                {
                    partition_id
                    for key, partition_id in collect_rows(
                        joined_df.select("key", spark_partition_id())
                    )
                    if key == 0
                }
            )
            >= 6
        )


def test_hot_key_detection_is_cached_across_operators_on_same_input(spark, monkeypatch):
    searched_keys = []

    def spy_find_hot_keys(df, key, **kwargs):
        searched_keys.append(key)
        return find_hot_keys(df, key, **kwargs)

    monkeypatch.setattr(hot_keys, "find_hot_keys", spy_find_hot_keys)
    clicks_df = prepare_clicks(create_events_df(spark, parse_events("O1 P2 C3")))
    with session_setting(spark, HOT_KEY_ROWS_CONF, "50"):
        attribute_by_interval(clicks_df)
        attribute_by_sequence(clicks_df)
        assert hot_keys.detect_hot_keys(
            clicks_df, "userId"
        ) is None and searched_keys == ["userId"]
    with session_setting(spark, HOT_KEY_ROWS_CONF, "2"):
        assert hot_keys.detect_hot_keys(clicks_df, "userId") is not None


def count_rows_per_partition(df) -> list[int]:
    return [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]


def test_many_to_many_purchase_join_is_split_across_tasks(spark):
    ledger_df = create_ledger_df(spark, p=1.0, q=2.0).withColumn(
        "n", explode(sequence(lit(1), lit(2_000)))
    )
    attributions_df = table(
        spark, "purchaseId string, n int", [("p", 1)] * 300 + [("q", 1)]
    )
    attributions_df = attributions_df.withColumns(
        {name: lit("c") for name in SESSION_ATTRIBUTION_SCHEMA.names}
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        partition_sizes = count_rows_per_partition(
            purchase_projection(
                ledger_df.filter("purchaseId = 'p' OR n = 1"), attributions_df
            )
        )
    assert (
        sum(partition_sizes) == 2_000 * 300 + 1
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_interval_attribution_with_identical_timestamps_is_split_across_tasks(spark):
    event_codes = [
        f"{type_code}{i:04}{suffix}"
        for i in range(1_500)
        for type_code, suffix in ("Oa", "Cb")
    ] + ["P1"] * 400
    events_df = create_events_df(
        spark,
        [make_event("kiosk", code, START) for code in event_codes]
        + parse_events("O1=P2 C3"),
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        partition_sizes = count_rows_per_partition(
            attribute_by_interval(prepare_clicks(events_df))
        )
    assert (
        sum(partition_sizes) == 1_500 * 400 + 1
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        (500, 500),
        *((300, leaf) for leaf in range(290, 320)),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    ]
    assert_rows_equal(
        connected_components(table(spark, "a int, b int", edges + edges[:9])), expected
    )
