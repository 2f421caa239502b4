"""Test queries on small synthetic inputs against hand-computed results."""

import random
from datetime import datetime, timedelta

import pytest

from cinemetry.queries import get_named_queries
from cinemetry.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, collect_rows, write_parquet

QUERIES = get_named_queries()


def at(minutes=0, seconds=0):
    return datetime(2025, 1, 1) + timedelta(minutes=minutes, seconds=seconds)


def add_row_ids(id_column, rows):
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def make_reading(device="a", minutes=0, seconds=0, **fields):
    return {
        "device_id": device,
        "measured_at": at(minutes, seconds),
        "received_at": at(minutes, seconds),
        **fields,
    }


def deliveries(**files):
    records = [
        (name, record_no, text)
        for name in files
        for record_no, text in enumerate(["header", *files[name]])
    ]
    return [(record_id, *record) for record_id, record in enumerate(records)]


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, **datasets):
        for dataset, rows in datasets.items():
            write_parquet(tmp_path / f"{dataset}.parquet", dataset, rows)
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_outage_requires_three_consecutive_failures_per_counter(query):
    requests = [
        {
            "requested_at": at(minute),
            "endpoint": "/api/visits",
            "error_text": "down" if status == "x" else None,
        }
        for minute, status in enumerate("xx.xxx.")
    ]
    requests = add_row_ids(
        "request_id", [*requests, {"requested_at": at(4), "endpoint": "/api/count"}]
    )
    result_df = query("counter_store_outages", api_requests=requests + requests[:1])
    assert collect_rows(result_df) == [("visits", 4, at(3), at(5), 3)]


def test_burst_requires_twenty_requests_at_most_two_minutes_apart(query):
    times = [at(2 * step) for step in range(20)] + [
        at(40 + step, 1) for step in range(19)
    ]
    requests = [
        {"requested_at": time, "endpoint": "/api/compute", "client_addr": "c"}
        for time in times
    ]
    requests = add_row_ids("request_id", requests)
    assert collect_rows(
        query("load_test_bursts", api_requests=requests + requests[-1:])
    ) == [("c", at(0), at(38), 20)]


def test_replicas_count_as_active_for_five_clock_minutes(query):
    served = [(0, "a"), (0, "b"), (0, "c"), (4, "d"), (5, None), (60, None)]
    requests = [
        {
            "requested_at": at(minute, 9),
            "endpoint": "/api/compute",
            "served_by": replica,
        }
        for minute, replica in served
    ]
    requests = add_row_ids(
        "request_id",
        [*requests, {"requested_at": at(), "endpoint": "/api/count", "served_by": "a"}],
    )
    assert_same_rows(
        query("autoscaling_timeline", api_requests=requests * 2),
        [
            (at(0), 4, 3, 3, None, False),
            (at(4), 1, 1, 4, 1, True),
            (at(5), 1, 1, 1, -3, False),
            (at(60), 1, 1, 0, -1, False),
        ],
    )


def test_clock_offset_ignores_late_arriving_readings(query):
    offsets = {
        "fast": [90] * 5 + [-4000] * 4 + [5000],
        "slow": [-31, -40],
        "right": [30, 0],
    }
    rows = [
        make_reading(device, measured_at=at(seconds=offset))
        for device in offsets
        for offset in offsets[device]
    ]
    assert_same_rows(
        query("device_clock_offsets", sensor_readings=add_row_ids("reading_id", rows)),
        [
            ("fast", 10, 90, "ahead"),
            ("slow", 2, -31, "behind"),
            ("right", 2, 30, "in_step"),
        ],
    )


def test_excursion_ends_when_value_returns_to_range_or_crosses_opposite_bound(query):
    values = [20.0, 36.0, 39.0, 37.0, 14.0, 12.0, 13.0, 35.0]
    rows = add_row_ids(
        "reading_id",
        [
            make_reading(minutes=minute, temperature=value)
            for minute, value in enumerate(values)
        ],
    )
    result_df = query("range_excursions", sensor_readings=rows)
    assert_same_rows(
        result_df,
        [
            ("a", "temperature", 2, "high", at(1), at(3), 3, 39.0),
            ("a", "temperature", 5, "low", at(4), at(6), 3, 12.0),
        ],
    )


def test_resampling_interpolates_only_short_gaps(query):
    temperatures = [(2, 0.0), (2, 20.0), (12, 30.0), (45, 25.0), (47, 9.0)]
    rows = [
        make_reading(minutes=minute, temperature=value)
        for minute, value in temperatures
    ]
    assert_same_rows(
        query("reading_resample", sensor_readings=add_row_ids("reading_id", rows)),
        [
            ("a", at(5), 23.0, True),
            ("a", at(10), 28.0, True),
            ("a", at(45), 25.0, False),
        ],
    )


def test_similar_movies_share_director_and_genre_but_not_title(query):
    movies = [
        (1, "A", 2000, 0.0, 1, "x/y", None, "D"),
        (2, "B", 2000, 7.0, 1, "x/ y", None, "D/E"),
        (3, "A", 2000, 9.0, 1, "x", None, "E"),
        (4, "C", 2000, 8.0, 1, "y", None, "D"),
        (5, "Z", 2000, 9.9, 1, "z", None, "D"),
    ]
    assert_same_rows(
        query("similar_movies", movies=movies),
        [
            (1, 1, 4, 8.0),
            (1, 2, 2, 7.0),
            (2, 1, 3, 9.0),
            (2, 2, 4, 8.0),
            (3, 1, 2, 7.0),
            (4, 1, 2, 7.0),
        ],
    )


def test_site_baseline_is_median_of_at_least_three_devices(query):
    hourly = {"a": [20.0, 22.0, 30.0], "b": [21.0, 23.0, 30.0], "c": [30.0, 34.0]}
    rows = [
        make_reading(device, 60 * hour, temperature=t)
        for device in hourly
        for hour, t in enumerate(hourly[device])
    ]
    devices = [(device, "north", 60.0, 1) for device in hourly]
    assert_same_rows(
        query(
            "site_peer_comparison",
            sensor_readings=add_row_ids("reading_id", rows),
            devices=devices,
        ),
        [
            ("a", "north", 2, 21.0, 22.0),
            ("b", "north", 2, 22.0, 22.0),
            ("c", "north", 2, 32.0, 22.0),
        ],
    )


def test_redelivery_delay_is_measured_from_first_delivery(query):
    rows = [make_reading(seq=1, received_at=at(seconds=delay)) for delay in (7, 2, 2)]
    rows += [make_reading(seq=2), make_reading(seq=None), make_reading("stray", seq=1)]
    assert_same_rows(
        query(
            "qos_redelivery_report",
            sensor_readings=add_row_ids("reading_id", rows),
            devices=[("a", None, 60.0, 1)],
        ),
        [(1, 2, 2, 5_000_000, 5_000_000), (None, 1, 0, None, None)],
    )


def test_reading_clean_job_corrects_clock_offset(query):
    rows = [
        make_reading(seq=1, measured_at=at(60), temperature=float("nan")),
        make_reading(seq=1, measured_at=at(60), received_at=at(3)),
        make_reading(seq=2, measured_at=at(1500), received_at=at(1450)),
        make_reading(seq=3, measured_at=datetime(1970, 1, 1), received_at=at(20)),
    ]
    result_df = query(
        "reading_clean_job", sensor_readings=add_row_ids("reading_id", rows)
    )
    assert_same_rows(
        result_df.select("reading_id", "event_at", "time_source", "temperature"),
        [
            (1, at(0), "device", None),
            (3, at(1440), "device", None),
            (4, at(20), "gateway", None),
        ],
    )
    assert {path.split("/")[-2] for path in result_df.inputFiles()} == {
        "utc_day=2025-01-01",
        "utc_day=2025-01-02",
    }


def test_shared_id_senders_separates_senders_and_ignores_restarts(query):
    rng, rows, expected = random.Random(0), [], []
    series = [
        ("shared", 0, 600),
        ("shared", 7, 600),
        ("shared", 950, 60),
        ("own", 0, 60),
        ("own", 5000, 60),
    ]
    for sender_no, (device, start, interval) in enumerate(series, 1):
        for seq in [*range(1, 9), *range(12, 20), 5]:
            rows.append(
                make_reading(
                    device,
                    seconds=start + seq * interval + rng.uniform(-0.03, 0.03),
                    seq=seq,
                )
            )
            expected += [(len(rows), sender_no, float(interval))] * (device == "shared")
    rows += [
        make_reading("resets", seq, seq=seq, measured_at=at(seq - 10**6))
        for seq in range(1, 9)
    ]
    rows += [
        make_reading("resets", 99 + seq, seq=seq, measured_at=at(seq - 10**6, 5))
        for seq in range(1, 9)
    ]
    rows.append(make_reading("shared"))
    result_df = query(
        "shared_id_senders", sensor_readings=add_row_ids("reading_id", rows)
    )
    assert_same_rows(
        result_df.select("reading_id", "sender_no", "interval_s"),
        [*expected, (len(rows), None, None)],
    )


@pytest.mark.parametrize("name", ["above_decade_average", "above_decade_average_sql"])
def test_above_decade_average_preserves_full_precision(query, name):
    decades = {
        1950: [7.0, 7.0000000000002],
        1960: [1e6, 1_000_000.01],
        1970: [7.1149999999999, 7.1349999999999],
    }
    movies = add_row_ids(
        "row_id",
        [
            {"year": year, "rating_score": score}
            for year in decades
            for score in decades[year]
        ],
    )
    result_df = query(name, movies=movies).select(
        "place", "row_id", "decade_avg", "diff"
    )
    assert sorted(collect_rows(result_df)) == [
        (1, 4, 1_000_000.01, 0.01),
        (2, 6, 7.12, 0.01),
        (3, 2, 7.0, 0.0),
    ]


def test_mean_just_below_midpoint_rounds_down(query):
    movies = [{"row_id": 1, "year": 1994, "rating_score": 7.1249999999999}]
    assert collect_rows(query("decade_trend", movies=movies)) == [(1990, 1, 7.12)]


def test_schema_report_includes_added_column(query, tmp_path):
    write_parquet(
        tmp_path / "movies.parquet",
        f"{SCHEMAS['movies']}, minutes int",
        [{"row_id": 1}],
    )
    assert collect_rows(query("schema_report"))[-1][:3] == ("minutes", 9, "int")


def test_truncated_record_does_not_drop_records_from_other_files(query, either_scale):
    records = deliveries(
        a=["A,1990,1.0", '"cut off,1994,7.0'], b=[f"B{i},1990,2.0" for i in range(5)]
    )
    result_df = query("movie_clean_job", movie_csv=records[::-1])
    assert sorted(row[0] for row in collect_rows(result_df)) == [
        "A",
        "B0",
        "B1",
        "B2",
        "B3",
        "B4",
    ]


def test_very_wide_record_fails_strict_ingest_but_parses_in_permissive_readers(query):
    records = deliveries(a=['"W, ""x""",1994,7.5,3,g,c,d' + "," * 21_000])
    assert (
        collect_rows(query("csv_validated_ingest", movie_csv=records))[0][1]
        == "bad_field_count"
    )
    assert collect_rows(query("coerce_numeric")) == [(1, 'W, "x"', 7.5, 3.0, False)]
    assert collect_rows(query("csv_multiline_scan")) == [
        ('W, "x"', 1994, 7.5, 3, "g", "c", "d")
    ]


def test_line_based_load_splits_multiline_records_and_infers_types(query):
    records = deliveries(
        a=['"two\nlines",1994, 7.5 ,3000000000,007', " \t", "B,N/A,1e1,,8,,,extra"]
    )
    types = "string,string,string,bigint,int,string,string"
    assert_same_rows(
        query("csv_line_load_job", movie_csv=records),
        [
            ("two", None, None, None, None, None, None, types),
            ('lines"', 1994.0, 7.5, 3e9, "007", None, None, types),
            ("B", None, 10.0, None, "8", None, None, types),
        ],
    )


def test_extreme_payloads_yield_null_only_for_overflowing_value(query):
    payloads = [
        '{"x": ' + "[" * 1200 + "]" * 1200 + ', "seq": 1, "temperature": 21}',
        '{"seq": ' + "9" * 1500 + ', "temperature": 22}',
        '{"' + "k" * 60_000 + '": 0, "seq": 3, "temperature": 23.' + "0" * 1500 + "}",
    ]
    messages = [
        (i, "edge/sensors/a", payload.encode(), 0, at())
        for i, payload in enumerate(payloads)
    ]
    result_df = query("parse_readings", sensor_messages=messages).select(
        "message_id", "seq", "temperature"
    )
    assert_same_rows(result_df, [(0, 1, 21.0), (1, None, 22.0), (2, 3, 23.0)])
