"""Times at their limits, upserts at equal times, and XML with namespaces."""

import datetime as dt

from pyspark.sql import functions as F

from quill.functions.datetime import strict_timestamp_ntz
from quill.operators.accounts import merge_current
from quill.operators.devices import device_text
from quill.sources.xml_records import xml_file_check, xml_records


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([("2026-12-31 23:59:59",), ("2026-12-31 23:59:60",), ("2026-02-30 00:00:00",)], "t string")
    got = [r[0] for r in rows.select(strict_timestamp_ntz(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 12, 31, 23, 59, 59), None, None]


def test_device_text_keeps_the_written_time_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on this day
        row = spark.sql("select timestamp_ntz'2026-03-08 02:30:00' ts, 'M' manufacturer, 'd' device_id, 1.5D latitude, 2.5D longitude")
        assert device_text(row).first()["line"] == "2026-03-08 02:30:00,M,d,1.5,2.5"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_account_row_of_equal_time_replaces_the_stored_one(spark):
    schema = "account_id bigint, first_name string, last_name string, postal_code string, modified timestamp_ntz, path string"
    at = dt.datetime(2026, 3, 1)
    stored = spark.createDataFrame([(1, "Zoe", "Z", "9", at, "z"), (2, "New", "N", "1", at, "a")], schema)
    incoming = spark.createDataFrame([(1, "Ann", "A", "1", at, "a"), (2, "Old", "O", "1", at - dt.timedelta(1), "b")], schema)
    got = {r.account_id: r.first_name for r in merge_current(stored, incoming).collect()}
    assert got == {1: "Ann", 2: "New"}


def test_namespaces_do_not_hide_activations(spark):
    text = '<activations xmlns="urn:a"><activation><account-number>7</account-number><model>M</model></activation></activations>'
    files = spark.createDataFrame([("a.xml", text)], "path string, content string")
    record = xml_records(files).first()
    assert (record["account"], record["model"]) == ("7", "M")
    assert xml_file_check(files).first()["activations"] == 1
