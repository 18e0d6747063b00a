"""Readers and writers: exact round trips on small hand-built rows, including odd ones."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from editsurge.operators.features import FEATURES
from editsurge.sources import dump, featureset, labels as sheets
from editsurge.sources import feeds as sf


def _tmp():
    return tempfile.mkdtemp(prefix="editsurge-test-")


def test_label_sheet_round_trip_keeps_awkward_text(spark):
    ts = dt.datetime(2026, 3, 5, 23, 0, tzinfo=dt.timezone.utc)
    # Comments made up for the test: commas, quotes, newlines, accents, empty and null.
    rows = [
        (0, ts, 1, "A", 20, False, 3, "u", "EVENT", "", 'said "yes", then left'),
        (1, ts, 2, "Bé_ç", 15, None, 2, "u", "", None, "line one\nline two"),
        (2, ts, 3, "C", 16, True, 2, None, "NONE", "EDIT_WAR", ""),
        (3, ts, 4, None, 30, False, 5, "u", None, "", "trailing comma,"),
    ]
    df = spark.createDataFrame(rows, sheets.SHEET_SCHEMA).withColumnsRenamed(
        {sheets.CLASS_HEADER: "label", sheets.SECOND_CLASS_HEADER: "second_class", sheets.COMMENT_HEADER: "comment"})
    path = _tmp() + "/sheet"
    sheets.write_label_sheet(df, path)
    back = sheets.read_label_sheet(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    header = spark.read.text(path).first()[0]
    assert '"EVENT, EDIT_WAR, VANDALISM, NONE, MOVED_OR_DELETED"' in header


def test_feature_set_roles_are_fixed(spark):
    cols = ["event_timestamp", "page_title", "target"] + FEATURES
    row = (dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), "P", 1) + tuple(
        True if c == "cur_yr_in_title" else 1.0 for c in FEATURES)
    schema = "event_timestamp timestamp, page_title string, target int, " + ", ".join(
        f"{c} {'boolean' if c == 'cur_yr_in_title' else 'double'}" for c in FEATURES)
    # Columns deliberately given in reverse order: the writer fixes the order.
    df = spark.createDataFrame([row], schema).select(*reversed(cols))
    path = _tmp() + "/fs"
    featureset.write_feature_set(df, path)
    roles = featureset.column_roles(featureset.read_feature_set(spark, path))
    assert [c for _, c, _ in roles] == cols
    assert [r for _, _, r in roles][:3] == ["key", "key", "target"]
    assert featureset.feature_order(featureset.read_feature_set(spark, path)) == FEATURES


def _line(**fields):
    parts = [""] * dump.N_FIELDS
    for k, v in fields.items():
        parts[dump.FIELD_INDEX[k]] = v
    return "\t".join(parts)


def test_dump_lines_edge_cases(spark):
    good = _line(event_entity="revision", event_timestamp="2026-02-01 00:00:00.0", page_id="7", revision_id="9",
                 page_title="NaN", event_comment='"quoted start', revision_minor_edit="true")
    lines = [
        ("f", 0, good),
        ("f", 1, good + "\r"),
        ("f", 2, ""),
        ("f", 3, "\t".join(good.split("\t")[:10])),
        ("f", 4, good + "\textra"),
        ("f", 5, _line(event_timestamp="2026-13-01 00:00:00", page_id="1")),
        ("f", 6, _line(event_timestamp="2026-02-01 00:00:00", page_id="x1")),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows, bad = dump.read_history_lines(df, keep=["event_timestamp", "page_id", "page_title", "event_comment",
                                                  "revision_minor_edit"])
    got = {r["line_no"]: r for r in rows.collect()}
    assert set(got) == {0, 1, 3, 4}
    assert got[0]["page_title"] == "NaN" and got[0]["event_comment"] == '"quoted start'
    assert got[1]["field_count"] == 74 and got[4]["field_count"] == 75 and got[3]["field_count"] == 10
    assert got[3]["page_id"] is None
    assert got[0]["event_timestamp"] == dt.datetime(2026, 2, 1, 0, 0)
    assert sorted(r["line_no"] for r in bad.collect()) == [5, 6]
    q = dump.line_quality(df).first()
    assert (q["lines"], q["empty"], q["short"], q["long"], q["bad_time"], q["bad_id"], q["quarantined"]) == \
        (7, 1, 1, 1, 1, 1, 2)


def test_feed_payload_status(spark):
    # Messages made up for the test.
    payloads = ['{"meta": {"id": "a"}}', '{"meta": {"id": "a"', "[1, 2]", '{"meta": "x"}', '{"other": 1}', ""]
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    got = [r[0] for r in df.select(sf.payload_status(F.col("payload"))).collect()]
    assert got == [None, "malformed", "malformed", "no_meta", "no_meta", "malformed"]


def test_feed_landing_flattens_and_filters(spark):
    # Messages made up for the test: one kept, one bot, one other wiki, one with no bot field.
    def msg(i, bot=None, domain="en.wikinet.example"):
        b = "" if bot is None else f', "bot": {str(bot).lower()}'
        return (i, 0, dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc),
                '{"$schema": "/rc", "type": "edit", "namespace": 0, "title": "T"%s, "meta": {"id": "m%d", '
                '"domain": "%s", "dt": "2026-04-15T10:00:00Z"}, "length": {"new": 5}}' % (b, i, domain))
    raw = spark.createDataFrame([msg(1, False), msg(2, True), msg(3, None, "de.wikinet.example"), msg(4)],
                                "log_offset long, log_partition int, received_at timestamp, payload string")
    out = sf.land_rows(raw, sf.RECENTCHANGE, "en.wikinet.example")
    assert out.columns == [n for n, _ in sf.flat_columns(sf.RECENTCHANGE)] and len(out.columns) == 30
    got = {r["meta_id"]: r for r in out.collect()}
    assert set(got) == {"m1", "m4"}
    assert got["m1"]["schema"] == "/rc" and got["m1"]["length_new"] == 5 and got["m1"]["length_old"] is None
