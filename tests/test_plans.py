"""Physical-plan checks: filters and projections reach the scan, filters stay
shuffle-free, and only the Avro decoder runs Python."""

import pytest

from tidewatch.plans import monitor, sensors, stations, text, variants
from tests.conftest import sf_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_readings_is_a_pushed_down_filter(spark):
    p = plan(sensors.hot_readings_query(spark, sf_dir("sf0.01")))
    assert "Exchange" not in p
    assert "PushedFilters: [IsNotNull(temp), GreaterThan(temp,60.0)]" in p


@pytest.mark.parametrize("query", [
    sensors.device_minute_hot_counts_query, sensors.device_reading_sessions_query, variants.variant_average_query,
    text.windowed_word_count_query, text.top_words_per_window_query, stations.station_sequence_alerts_query,
    
])
def test_no_python_outside_avro(spark, query):
    p = plan(query(spark, sf_dir("sf0.01")))
    assert "Python" not in p and "ArrowEval" not in p


def test_topic_scan_reads_only_needed_columns(spark):
    p = plan(monitor.undecodable_messages_query(spark, sf_dir("sf0.01")))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<value:binary,topic:string,partition:int,offset:bigint>"


def test_hot_counts_push_the_condition_into_the_scan(spark):
    p = plan(sensors.hot_sensor_monitor_query(spark, sf_dir("sf0.01")))
    assert "GreaterThan(temp,60.0)" in p.split("PushedFilters: ")[1].split("]")[0]


def test_bounds_are_carried_forward_without_range_conditions(spark):
    p = plan(monitor.events_with_latest_bounds_query(spark, sf_dir("sf0.01")))
    joins = [line for line in p.split("\n") if "Join" in line]
    assert joins and not any("<" in line.split("Join", 1)[1] for line in joins)


def test_as_of_join_shuffles_events_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        p = plan(monitor.events_with_latest_bounds_query(spark, sf_dir("sf0.01"))).split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    depth = [len(line) - len(line.lstrip(" :+-")) for line in p]
    at = next(i for i, line in enumerate(p) if "Scan ExistingRDD[partition" in line)
    shuffles, level = 0, depth[at]
    for i in range(at, -1, -1):  # up to the root
        if depth[i] < level:
            shuffles, level = shuffles + ("- Exchange" in p[i]), depth[i]
    assert shuffles == 1


def test_only_events_with_a_number_are_joined_for_corrections(spark):
    p = plan(monitor.alert_corrections_query(spark, sf_dir("sf0.01"))).split("\n")
    scans = [i for i, line in enumerate(p) if "Scan ExistingRDD[partition" in line]
    assert scans and all("Filter" in p[i - 1] and "isnotnull(value" in p[i - 1] for i in scans)
