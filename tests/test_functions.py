"""Column functions on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from retail_ops.functions.attributes import mask_attributes
from retail_ops.functions.crypto import decrypt_text, encrypt_text, pad_national_id
from retail_ops.functions.dates import reformat_wall_clock, to_local_time
from retail_ops.functions.text import render_cell, role_column_name, top_level_folder, trim_control
from retail_ops.sinks.csv import csv_field


def _one(spark, col_fn, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(col_fn(F.col("v"))).collect()]


def test_to_local_time(spark):
    got = _one(spark, to_local_time, [
        "2026-02-01T20:30:22.1239999+00:00", "2026-02-01T03:00:00Z", "2026-02-01T20:30:22",
        "2026-02-30T00:00:00Z", "junk", "2026-02-01T20:30:22+25:00", None, "  ", "",
        "2026-02-01", "1994-02-01T12:00:00Z", "2026-02-01T10:00-05:00"])
    assert got == ["2026-02-01 15:30:22.123", "2026-01-31 22:00:00.000", "2026-02-01T20:30:22",
                   "2026-02-30T00:00:00Z", "junk", "2026-02-01T20:30:22+25:00", None, None, None,
                   "2026-02-01", "1994-02-01 08:00:00.000", "2026-02-01 10:00:00.000"]


def test_to_local_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 2026-03-08 02:30 does not exist in New York; the Lima text must not move.
        got = _one(spark, to_local_time, ["2026-03-08T07:30:00Z"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2026-03-08 02:30:00.000"]


def test_reformat_wall_clock(spark):
    got = _one(spark, reformat_wall_clock, [
        "2026-02-01T20:30:22.123-05:00", "2026-02-01T20:30:22", "2026-02-01", "2026-02-01T20:30:22+25:00",
        "2026-02-01T20:30:22.5Z", "04/02/2026 01:06", None, " \t", "2025-02-30T10:00:00Z"])
    assert got == ["2026-02-01 20:30:22.123", "2026-02-01 20:30:22.000", "2026-02-01",
                   "2026-02-01T20:30:22+25:00", "2026-02-01 20:30:22.500", "04/02/2026 01:06", None, None,
                   "2025-02-30T10:00:00Z"]


def test_trim_control_removes_tabs_and_control_characters(spark):
    assert _one(spark, trim_control, ["\t 12-01\r\n", "a b", "\x01x\x1f", " # c "]) == ["12-01", "a b", "x", "# c"]


def test_render_cell(spark):
    assert _one(spark, render_cell, ["a" * 30, "b" * 31, None, "é" * 31]) == \
        ["a" * 30, "b" * 27 + "...", "NULL", "é" * 27 + "..."]


def test_pad_national_id(spark):
    df = spark.createDataFrame([("123", "DNI"), ("123", "CE"), ("123", None), ("  123456", "DNI"),
                                ("", "DNI"), ("12345678", "DNI"), (" 12 ", "DNI")], "d string, t string")
    got = [r[0] for r in df.select(pad_national_id(F.col("d"), F.col("t"))).collect()]
    assert got == ["00000123", "123", "123", "  123456", "00000000", "12345678", "00000012"]


def test_role_column_name_and_folder(spark):
    assert _one(spark, role_column_name, ["A B", "A.B", "Ádmin. x"]) == ["A_B", "A_B", "Ádmin__x"]
    assert _one(spark, top_level_folder, ["a/b/c", "c", "/c", "Imagenes/x"]) == ["a", None, "", "Imagenes"]


def test_encrypt_decrypt_round_trip_and_wrong_aad(spark):
    key = bytes(range(32))  # made-up key for the test
    df = spark.createDataFrame([("José Pérez", "S-1", key), (None, "S-2", key)], "p string, aad string, k binary")
    enc = df.select("aad", "k", encrypt_text(F.col("p"), F.col("k"), F.col("aad")).alias("c"))
    back = enc.select(decrypt_text(F.col("c"), F.col("k"), F.col("aad"))).collect()
    assert [r[0] for r in back] == ["José Pérez", None]
    wrong = enc.select(decrypt_text(F.col("c"), F.col("k"), F.lit("other"), on_error="null")).collect()
    assert [r[0] for r in wrong] == [None, None]
    with pytest.raises(Exception):
        enc.select(decrypt_text(F.col("c"), F.col("k"), F.lit("other"))).collect()


def test_mask_attributes(spark):
    # Made-up secrets for the test.
    attrs = {"idToken": "tok-123", "refreshToken": "r-9", "apiKey": "k", "password": "pw",
             "content": "x" * 150, "bucket": "b"}
    df = spark.createDataFrame([(attrs,)], "a map<string,string>")
    got = df.select(mask_attributes(F.col("a"))).collect()[0][0]
    assert got["idToken"] == got["password"] == got["apiKey"] == got["refreshToken"] == "********"
    assert got["content"] == "x" * 100 + "..."
    assert got["bucket"] == "b"


def test_csv_field(spark):
    got = _one(spark, csv_field, ['q"x', "a,b", "l\nm", "r\rs", "plain", None, ""])
    assert got == ['"q""x"', '"a,b"', '"l\nm"', '"r\rs"', "plain", "", ""]


def test_date_text_with_a_line_feed_is_returned_unchanged(spark):
    from retail_ops.functions.dates import reformat_wall_clock, to_local_time
    text = "2026-02-01T03:00:00Z\n"
    row = spark.createDataFrame([(text,)], "t string").select(to_local_time(F.col("t")), reformat_wall_clock(F.col("t"))).first()
    assert tuple(row) == (text, text)
