"""CSV sink: exact bytes on disk and an exact round trip."""

import glob
import os

from retail_ops.sinks.csv import read_csv_report, write_csv_report

# Made-up field values for the test, awkward on purpose.
VALUES = ["#abc", " lead", "trail ", "a,b", 'q"x', "l\nm", "r\rs", "", None, "plain", "tab\there", "\\back"]


def _expected(v):
    if v is None:
        return ""
    if any(ch in v for ch in ',"\n\r'):
        return '"' + v.replace('"', '""') + '"'
    return v


def test_csv_bytes_follow_the_quoting_rule(spark, run_dir):
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(VALUES)], "pos long, v string, w string")
    path = os.path.join(run_dir, "r")
    write_csv_report(df, path, order_by=("pos",))
    raw = "".join(open(f, encoding="utf-8", newline="").read() for f in sorted(glob.glob(path + "/part-*")))
    assert raw == "v,w\n" + "".join(f"{_expected(v)},x\n" for v in VALUES)
    back = sorted((r["v"], r["w"]) for r in read_csv_report(spark, path, ["v", "w"]).collect())
    assert back == sorted(("" if v is None else v, "x") for v in VALUES)
