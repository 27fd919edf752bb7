"""The multi-output jobs write every piece they promise, from raw text lists too."""

import os

import pytest
from pyspark.sql import functions as F

from retail_ops.plans import audit, directory, orders, sales
from retail_ops.sinks.csv import read_csv_report
from retail_ops.operators import orders as order_ops
from tests.conftest import table_dir


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_reconciliation_from_raw_id_file(spark, run_dir):
    base = table_dir("sf0.001")
    ids = [r["order_id"] for r in spark.read.parquet(base + "/order_responses.parquet")
           .select("order_id").distinct().orderBy("order_id").limit(3).collect()]
    # Made-up id list: white space, a blank, a '#' line, a repeat and an unknown id.
    text = f" {ids[0]}\t\r\n\n#{ids[1]}\n{ids[1]}\n{ids[0]}\n9999999999999-01\n"
    path = os.path.join(run_dir, "ids.txt")
    _write(path, text)
    tenant = spark.read.parquet(base + "/order_responses.parquet").filter(F.col("order_id") == ids[0]).first()["tenant"]
    req = orders.order_requests_from_file(spark, path, tenant.upper())
    out = orders.run_reconciliation(spark, base, run_dir + "/out", requests=req)
    rows = read_csv_report(spark, run_dir + "/out/report", list(order_ops.REPORT_COLUMNS)).collect()
    assert [r["orderId"] for r in rows] == [ids[0], "#" + ids[1], ids[1], ids[0], "9999999999999-01"]
    assert rows[4]["success"] == "false" and rows[4]["errorMessage"].startswith("Error VTEX API: ")
    total = {r["tenant"]: r["total"] for r in out["summary"]}
    assert total[tenant] == 5 and sum(total.values()) == 5


def test_unknown_tenant_writes_nothing(spark, run_dir):
    path = os.path.join(run_dir, "ids.txt")
    _write(path, "1000000000001-01\n")
    req = orders.order_requests_from_file(spark, path, "no-such-shop")
    with pytest.raises(Exception, match="unknown tenant"):
        orders.run_reconciliation(spark, table_dir("sf0.001"), run_dir + "/out", requests=req)
    assert not os.path.exists(run_dir + "/out")


def test_missing_id_file_fails(spark, run_dir):
    with pytest.raises(Exception):
        orders.order_requests_from_file(spark, os.path.join(run_dir, "absent.txt"), "x").count()


def test_user_audit_job(spark, run_dir):
    base = table_dir("sf0.01")
    out = directory.run_user_audit(spark, base, run_dir + "/audit")
    c = out["counts"]
    assert c["existing"] + c["not_found"] + c["errors"] == c["total"]
    assert out["missing_file"] == (c["not_found"] > 0)
    # Made-up list of directory users that all exist: no missing-user file at all.
    first = spark.read.parquet(base + "/directory_users.parquet").filter("id is not null").orderBy("pos").first()
    path = os.path.join(run_dir, "users.txt")
    _write(path, f"# header comment\n  {first['id']}\n\n")
    out2 = directory.run_user_audit(spark, base, run_dir + "/audit2",
                                    requests=directory.user_requests_from_file(spark, path))
    assert out2["counts"]["total"] == 1 and not out2["missing_file"]
    assert not os.path.exists(run_dir + "/audit2/missing")


def test_audit_and_sales_jobs(spark, run_dir):
    assert audit.run_audit_reports(spark, table_dir("sf0.001"), run_dir + "/a") > 0
    assert os.path.isdir(run_dir + "/a/json") and os.path.isdir(run_dir + "/a/text")
    n = sales.run_sales_extract(spark, table_dir("sf0.001"), run_dir + "/s")
    lines = spark.read.text(run_dir + "/s/report").count()
    assert lines == n + 2


def test_directory_analysis_job(spark, run_dir):
    base = table_dir("sf0.01")
    out = directory.run_directory_analysis(spark, base, run_dir + "/d")
    assert out["total_users"] == directory.normalize_users(spark, base).count()
    assert spark.read.parquet(run_dir + "/d/role_reports").count() == directory.role_reports(spark, base).count()
    assert read_csv_report(spark, run_dir + "/d/user_roles", list(directory.USER_ROLES_HEADER)).count() == \
        out["total_users"]


def test_id_list_with_windows_line_endings(spark, run_dir):
    path = os.path.join(run_dir, "ids.txt")
    # Made-up id list for the test, saved with CRLF line endings and a tab.
    _write(path, "1000000000001-01\r\n\t1000000000002-01 \r\n\r\n#1000000000003-01\r\n")
    req = orders.order_requests_from_file(spark, path, "shop")
    kept = order_ops.read_order_ids(req).orderBy("pos").collect()
    assert [r["order_id"] for r in kept] == ["1000000000001-01", "1000000000002-01", "#1000000000003-01"]
    assert [r["pos"] for r in kept] == [1, 2, 4]


def test_text_audit_report_has_no_secret(spark, run_dir):
    base = table_dir("sf0.01")
    lines = audit.write_audit_text(spark, base, run_dir).collect()
    secrets = {v for r in spark.read.parquet(base + "/check_observations.parquet").collect()
               for k, v in r["attributes"].items() if k in ("idToken", "refreshToken", "apiKey", "password")}
    text = "\n".join(r["text"] for r in lines)
    assert secrets and "********" in text and not any(s in text for s in secrets)


def test_rerun_replaces_the_run_output(spark, run_dir):
    base = table_dir("sf0.001")
    out = run_dir + "/orders"
    orders.run_reconciliation(spark, base, out)
    first = read_csv_report(spark, out + "/report", list(order_ops.REPORT_COLUMNS)).count()
    orders.run_reconciliation(spark, base, out)
    assert read_csv_report(spark, out + "/report", list(order_ops.REPORT_COLUMNS)).count() == first
    assert first == orders.read_order_ids(spark, base).count()
    assert spark.read.json(out + "/summary").count() == spark.read.parquet(base + "/tenant_settings.parquet").count()
