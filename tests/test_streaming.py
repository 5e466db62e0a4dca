"""Tests for streaming queries that are interrupted mid-batch and restarted."""

import base64
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from tallymill import schemas
from tallymill.operators.exports import CELL_COLUMNS
from tallymill.plans.settings import SAMPLE_KEY
from tallymill.plans.streams import stream_export_protection
from tallymill.sources.stored_table import StoredTable
from tallymill.streaming import access_log, exports, sales, traffic, weather
from tallymill.streaming.arrivals import LandingZone
from tests.comparison import assert_rows, collect_rows, run_sql
from tests.failures import stopped_before_publishing

DAY = date(2024, 6, 9)
SUNDAY_NIGHT = datetime(2024, 6, 9, 23, 58)


class StreamHarness:
    """Manages the landing and output directories of one streaming query under test."""

    def __init__(self, spark, table, base_dir):
        self.spark = spark
        self.table = table
        self.folder = base_dir
        self.landing = LandingZone(spark, str(base_dir / "landing"))
        self.numbers = count()

    def deliver(self, schema, *rows):
        input_dir = f"{self.landing.folder}/{next(self.numbers)}"
        self.table(rows, schema).coalesce(1).write.parquet(input_dir)

    def run(self, start_query, *args):
        start_query(self.landing, str(self.folder / "out"), *args).awaitTermination()

    def forget_last_batch(self):
        """Delete the last checkpoint commit to simulate a crash just after a batch was applied."""
        commits_dir = self.folder / "out" / "checkpoint" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink()

    def stored(self, table_name):
        return StoredTable.open(
            self.spark, str(self.folder / "out" / table_name)
        ).read()


@pytest.fixture
def stream(spark, table, tmp_path):
    return StreamHarness(spark, table, tmp_path)


def make_request(offset_minutes, code=200, days_late=0):
    ts = SUNDAY_NIGHT + timedelta(minutes=offset_minutes)
    return "ip", ts, "GET", "/", code, 10, DAY + timedelta(days=days_late)


REQUESTS_SCHEMA = schemas.with_file_date(schemas.TRAFFIC)


def test_late_rows_go_to_side_output_exactly_once(stream):
    stream.deliver(
        REQUESTS_SCHEMA, make_request(0, 404, days_late=2), make_request(0, days_late=3)
    )
    with stopped_before_publishing("daily/commits"):
        stream.run(traffic.follow_daily_figures)
    stream.run(traffic.follow_daily_figures)
    assert collect_rows(stream.stored("daily")) == [(DAY, 1, 1, 10, 1)]
    assert collect_rows(stream.stored("late")) == [make_request(0, days_late=3)]


def test_rejects_existing_output_without_checkpoint(stream):
    stream.deliver(REQUESTS_SCHEMA, make_request(0))
    (stream.folder / "out" / "daily").mkdir(parents=True)
    with pytest.raises(ValueError, match="no saved progress"):
        stream.run(traffic.follow_daily_figures)


def test_sales_batch_replay_is_idempotent(stream):
    sale = ("tea", 2, Decimal(3), DAY, DAY)
    null_product_sale = (None, 1, Decimal(1), DAY, DAY)
    stream.deliver(schemas.with_file_date(schemas.SALES), sale, null_product_sale)
    stream.run(sales.follow_sales)
    stream.forget_last_batch()
    stream.deliver(schemas.with_file_date(schemas.SALES), sale)
    stream.run(sales.follow_sales)
    assert collect_rows(stream.stored("revenue")) == [("tea", DAY, 2, 12, DAY)]
    assert collect_rows(stream.stored("quarantine")) == [null_product_sale]


@pytest.mark.usefixtures("small_splits")
def test_large_csv_file_is_splittable(stream):
    stream.landing = LandingZone(
        stream.spark, stream.landing.folder, "csv", single_line=True
    )
    (stream.folder / "landing").mkdir()
    lines = [
        ",".join(schemas.with_file_date(schemas.SALES)),
        *[f'"t,ea",1,2,{DAY},{DAY}'] * 500,
    ]
    (stream.folder / "landing" / "sales.csv").write_text("\r\n".join(lines))
    stream.run(sales.follow_sales)
    assert collect_rows(stream.stored("revenue")) == [("t,ea", DAY, 500, 1_000, DAY)]


def test_session_extended_past_midnight_leaves_no_stale_row(stream):
    stream.landing = LandingZone(stream.spark, stream.landing.folder, files_per_batch=1)
    for row in (
        make_request(0),
        (None, *make_request(0)[1:]),
        make_request(60, 500),
        make_request(30),
        make_request(10),
    ):
        stream.deliver(REQUESTS_SCHEMA, row)
    stream.run(traffic.follow_sessions)
    stream.forget_last_batch()
    stream.run(traffic.follow_sessions)
    assert collect_rows(stream.stored("sessions")) == [
        ("ip", SUNDAY_NIGHT, make_request(60)[1], 4, 1)
    ]


def test_next_day_recovery_is_preserved_across_unrelated_batches(stream):
    stream.deliver(REQUESTS_SCHEMA, make_request(0, 500), make_request(4))
    with stopped_before_publishing("recoveries/commits"):
        stream.run(traffic.follow_error_recovery)
    stream.deliver(REQUESTS_SCHEMA, make_request(-600))
    stream.run(traffic.follow_error_recovery)
    assert collect_rows(stream.stored("recoveries")) == [
        ("ip", "/", SUNDAY_NIGHT, make_request(4)[1])
    ]


@pytest.mark.parametrize(
    ("follow", "name", "late", "rewritten", "rows"),
    [
        (traffic.follow_distinct_requests, "requests", make_request(-3), 0, 21),
        (traffic.follow_sessions, "sessions", make_request(-3), 1, 20),
        (traffic.follow_sessions, "sessions", ("new", *make_request(-3)[1:]), 0, 21),
        (traffic.follow_error_recovery, "recoveries", make_request(3), 0, 20),
    ],
)
def test_late_row_does_not_rewrite_other_date_partitions(
    stream, follow, name, late, rewritten, rows
):
    stream.deliver(
        REQUESTS_SCHEMA, *(make_request(day * 24 * 60, 500) for day in range(20))
    )
    stream.run(follow)
    files_before = set(stream.stored(name).inputFiles())
    stream.deliver(REQUESTS_SCHEMA, late)
    stream.run(follow)
    files_after = set(stream.stored(name).inputFiles())
    assert (len(files_before - files_after), len(files_after - files_before)) == (
        rewritten,
        1,
    )
    assert stream.stored(name).count() == rows


def test_late_request_merges_into_multi_day_session(stream):
    stream.deliver(
        REQUESTS_SCHEMA, *(make_request(minute) for minute in range(0, 4_400, 20))
    )
    stream.run(traffic.follow_sessions)
    stream.deliver(REQUESTS_SCHEMA, make_request(-30, 404))
    stream.run(traffic.follow_sessions)
    expected_session = ("ip", make_request(-30)[1], make_request(4_380)[1], 221, 1)
    assert collect_rows(stream.stored("sessions")) == [expected_session]


def test_earliest_recovery_is_selected_for_out_of_order_events(stream):
    stream.landing = LandingZone(stream.spark, stream.landing.folder, files_per_batch=1)
    for row in (
        make_request(5),
        make_request(0, 500),
        make_request(3),
        make_request(4),
        make_request(-3, 503),
    ):
        stream.deliver(REQUESTS_SCHEMA, row)
    stream.run(traffic.follow_error_recovery)
    expected = [
        ("ip", "/", SUNDAY_NIGHT, make_request(3)[1]),
        ("ip", "/", make_request(-3)[1], None),
    ]
    assert_rows(stream.stored("recoveries"), expected)


def test_running_stream_deduplicates_as_files_arrive(stream):
    stream.deliver(REQUESTS_SCHEMA, make_request(0), make_request(0))
    polling_source = LandingZone(
        stream.spark, stream.landing.folder, poll_every="100 milliseconds"
    )
    query = traffic.follow_distinct_requests(polling_source, str(stream.folder / "out"))
    try:
        query.processAllAvailable()
        stream.deliver(REQUESTS_SCHEMA, make_request(0, days_late=400), make_request(1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(stream.stored("requests"), [make_request(0)[:-1], make_request(1)[:-1]])


def test_record_high_temperature_persists_across_restarts(stream):
    days = [DAY + timedelta(days=n) for n in range(3)]
    schema = schemas.with_file_date(schemas.WEATHER)
    stream.deliver(schema, (1, None, 20.0, None, days[0]))
    stream.run(weather.follow_temperature_records)
    stream.forget_last_batch()
    stream.deliver(
        schema, (1, None, 20.0, None, days[1]), (1, None, 21.0, None, days[2])
    )
    stream.run(weather.follow_temperature_records)
    assert_rows(
        stream.stored("alerts"), [(1, days[0], 20.0, None), (1, days[2], 21.0, 20.0)]
    )


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_alerts_are_independent_of_batch_size(stream, files_per_batch):
    stream.landing = LandingZone(
        stream.spark, stream.landing.folder, files_per_batch=files_per_batch
    )
    days = [DAY + timedelta(days=20 * n) for n in range(3)]
    for day_index, temperature in [
        (0, 20.0),
        (0, 22.0),
        (1, 23.0),
        (2, 30.0),
        (2, 29.0),
        (0, 25.0),
    ]:
        stream.deliver(
            schemas.with_file_date(schemas.WEATHER),
            (1, None, temperature, None, days[day_index]),
        )
    stream.run(weather.follow_temperature_records)
    assert_rows(
        stream.stored("alerts"), [(1, days[0], 25.0, None), (1, days[2], 30.0, 25.0)]
    )


def test_lines_without_timestamp_go_to_side_output(stream):
    (stream.folder / "landing").mkdir()
    line = '192.0.2.1 - - [01/Jul/2024:03:00:00 +0300] "GET / HTTP/1.1" 404 1'
    (stream.folder / "landing" / "a.log").write_text(f"{line}\n\n# rotated")
    stream.run(access_log.follow_log_windows)
    window_starts = [datetime(2024, 6, 30, 23, 55), datetime(2024, 7, 1)]
    assert_rows(
        stream.stored("windows"), [(start, "GET", 1, 1) for start in window_starts]
    )
    assert_rows(stream.stored("untimed"), [("",), ("# rotated",)])


def test_encrypted_records_are_written_exactly_once_without_leaking_secrets(stream):
    stream.landing = LandingZone(stream.spark, stream.landing.folder, files_per_batch=1)
    for record_id in (1, 2):
        stream.deliver(
            schemas.EXPORT_RECORDS, (record_id, "a.csv", *["made-up cell"] * 7)
        )
    stream.run(exports.follow_plain_exports, SAMPLE_KEY)
    stream.forget_last_batch()
    stream.run(exports.follow_plain_exports, SAMPLE_KEY)
    output_dir = stream.folder / "out"
    records = collect_rows(stream.spark.read.parquet(str(output_dir / "protected")))
    assert sorted(record[0] for record in records) == [1, 2]
    ivs = {
        base64.urlsafe_b64decode(token)[9:25]
        for record in records
        for token in record[2:]
    }
    assert len(ivs) == 14
    output_bytes = b"".join(
        path.read_bytes() for path in output_dir.rglob("*") if path.is_file()
    )
    aes_key = SAMPLE_KEY.secret[16:]
    for secret in (b"made-up cell", aes_key, aes_key.hex().upper().encode()):
        assert secret not in output_bytes


def test_streamed_exports_round_trip(spark, odd_dir):
    select_list = ", ".join(f"coalesce({column}, '')" for column in CELL_COLUMNS)
    _, expected = run_sql(
        f"""SELECT record_id, file_name, {select_list} FROM user_exports
            WHERE file_name NOT LIKE '%safe%' AND id IS DISTINCT FROM 'id'""",
        odd_dir,
    )
    protected_df = stream_export_protection(spark, odd_dir)
    assert_rows(protected_df.drop("email_token"), expected)
    assert protected_df.select("email_token").distinct().count() == len(expected)
