"""Small made-up rows for the places where text, numbers and feeds must not change."""

from pyspark.sql import functions as F

from editsurge.functions.time import utc_from_text
from editsurge.ml.scaling import robust_fit, standard_fit
from editsurge.ml.search import param_range
from editsurge.session import fresh_dir, path_exists
from editsurge.sources import feeds as sf
from editsurge.sources import labels
from editsurge.sources.dump import split_lines
from editsurge.streaming.landing import append_new


def test_hand_made_sheet_is_read_by_header(spark, tmp_path):
    text = (f'page_title,"{labels.CLASS_HEADER}",extra,event_timestamp,COMMENT\n'
            'A_b, EVENT,x,2026-03-01 05:00:00+00:00,"two, with\nlines"\nB,NONE ,y,2026-03-01 06:00:00,""\n')
    (tmp_path / "sheet.csv").write_text("," + "\n".join(text.split("\n")[:1]) + "\n" + "\n".join(
        f"{i}," + row for i, row in enumerate(text.split("\n", 1)[1].replace("\nlines", "").strip().split("\n"))))
    rows = labels.read_label_sheet(spark, str(tmp_path / "sheet.csv")).orderBy("counts_row").collect()
    assert [(r.counts_row, r.page_title, r.label, r.comment, r.event_timestamp.hour) for r in rows] == [
        (0, "A_b", " EVENT", "two, with", 5), (1, "B", "NONE ", "", 6)]
    assert rows[0].second_class is None


def test_payloads_must_be_one_json_object(spark):
    good = '{"meta": {"id": "a"}}'
    payloads = [good, "{'meta': {'id': 'a'}}", good + good, f"{good},{good}", '{"meta": 1}', "[1]", "{", None, f" {good} ", f"\t{good}\r\n", '{\n"meta":\n{}\n}\n']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")
    got = [r[0] for r in df.orderBy("i").select(sf.payload_status(F.col("payload"))).collect()]
    assert got == [None, "malformed", "malformed", "malformed", "no_meta", "malformed", "malformed", "malformed", None, None, None]


def test_repeated_autumn_hour_stays_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = spark.createDataFrame([("2025-11-02 06:30:00",), ("2025-11-02 05:30:00.5",), ("x",)], "t string")
        got = [r[0] for r in text.select(F.unix_micros(utc_from_text(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [1762065000000000, 1762061400500000, None]


def test_one_carriage_return_and_integer_ranges(spark):
    line = spark.createDataFrame([("a\tb\r\r",)], "line string")
    assert split_lines(line).first()["_f"] == ["a", "b\r"]
    assert param_range("lin", 1, 10, 5, int) == [1, 3, 5, 7, 10]


def test_small_scales_are_kept_and_constants_scale_by_one(spark):
    df = spark.createDataFrame([(i * 1e-17, 0.1) for i in range(9)], "small double, same double")
    for fit in (standard_fit, robust_fit):
        scale = fit(df, ["small", "same"])[1]
        assert 0 < scale["small"] < 1e-15 and scale["same"] == 1.0


def test_messages_without_event_time_land_once(spark):
    table = fresh_dir(spark, "landed").removeprefix("file:")  # a path without a scheme
    rows = spark.createDataFrame([("a", None), ("b", "2026-04-14 10:00:00")], "meta_id string, t string").select(
        "meta_id", F.col("t").try_cast("timestamp").alias("event_hour"))
    for _ in range(2):
        append_new(rows, table)
    assert path_exists(spark, table) and spark.read.parquet(table).count() == 2
