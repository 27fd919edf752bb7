"""Order reconciliation on hand-built rows covering every outcome case."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from retail_ops.operators import orders as ops
from retail_ops.plans import orders as plans
from tests.conftest import table_dir

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)


def _order(name, tx="ok"):
    body = {"status": "invoiced", "statusDescription": "Facturado", "isCompleted": True,
            "creationDate": "2026-02-01T03:00:00Z", "hostname": "shop",
            "cancellationData": {"cancellationDate": "2026-02-02T00:00:00Z"},
            "cancellationRequests": [{"cancellationRequestDate": "2026-02-01T20:30:22.1239999+00:00"}]}
    if tx == "ok":
        body["paymentData"] = {"transactions": [{"payments": [
            {"id": "P1", "paymentSystem": "4", "paymentSystemName": name}]}]}
    elif tx == "null_tx":
        body["paymentData"] = {"transactions": [None]}
    elif tx == "null_pay":
        body["paymentData"] = {"transactions": [{"payments": [None]}]}
    elif tx == "empty_first":
        body["paymentData"] = {"transactions": [{"payments": []}, {"payments": [{"id": "P2"}]}]}
    return json.dumps(body)


PAY = json.dumps({"paymentDate": "2026-02-01T20:30:22.123-05:00", "status": "CAPTURED",
                  "message": 'Rechazado: "CVV", revisar\nlinea 2'})


@pytest.fixture()
def case_tables(spark):
    # Made-up orders and replies for the test, truncated and error bodies included on purpose.
    tenants = spark.createDataFrame([("shop", "SH01", "host")], "tenant string, company_code string, account_host string")
    ids = ["A-01", "B-01", "C-01", "D-01", "E-01", "F-01", "G-01", "H-01", "I-01", "J-01", "K-01"]
    requests = spark.createDataFrame(
        [(i, "SHOP" if i % 2 else "shop", f" {x}\t") for i, x in enumerate(ids)]
        + [(100, "shop", "   "), (101, "shop", "#A-01"), (102, "Shop", "A-01")],
        "pos bigint, tenant string, order_id string")
    orders = spark.createDataFrame([
        ("shop", "A-01", T0, 200, _order("Visa")),                  # 5: both found
        ("shop", "B-01", T0, 200, _order("safetypay")),             # 3: skipped
        ("shop", "C-01", T0, 200, _order("LOTÉRICA")),              # 3: skipped
        ("shop", "D-01", T0, 200, _order("Loterica")),              # 4: looked up, no payment
        ("shop", "E-01", T0, 200, _order(None, "null_tx")),         # 2
        ("shop", "F-01", T0, 200, _order(None, "null_pay")),        # 2
        ("shop", "G-01", T0, 404, '{"error": "not found"}'),        # 1: http
        ("shop", "H-01", T0, 200, '{"status": "x"'),                # 1: truncated
        ("shop", "I-01", T0 - dt.timedelta(days=1), 200, _order("Visa")),
        ("shop", "I-01", T0, 503, None),                            # 1: latest reply failed
        ("shop", "J-01", T0, 200, _order(None, "empty_first")),     # 5: no payment info, found
        ("shop", "#A-01", T0, 200, _order("Visa")),
    ], "tenant string, order_id string, fetched_at timestamp_ntz, http_status int, body string")
    pays = spark.createDataFrame([
        ("SH01", "A-01", T0, 200, PAY), ("SH01", "B-01", T0, 200, PAY),
        ("SH01", "J-01", T0, 200, PAY), ("SH01", "#A-01", T0, 503, "Service Unavailable"),
    ], "company_code string, order_id string, fetched_at timestamp_ntz, http_status int, body string")
    return requests, tenants, orders, pays


def test_outcome_cases(case_tables):
    detail = ops.reconciliation_detail(*case_tables)
    got = {r["pos"]: (r["outcome"], r["success"], r["errorMessage"]) for r in ops.order_outcome(detail).collect()}
    assert {p: v[0] for p, v in got.items()} == {
        0: 5, 1: 3, 2: 3, 3: 4, 4: 2, 5: 2, 6: 1, 7: 1, 8: 1, 9: 5, 10: 1, 101: 4, 102: 5}
    assert got[4][2].startswith("Error inesperado: ")
    assert got[6][2].startswith("Error VTEX API: ") and got[10][2].startswith("Error VTEX API: ")
    assert got[3][2].startswith("Error Payment API: ")
    assert all(v[2] is None for v in got.values() if v[1])
    assert all("http" not in (v[2] or "") for v in got.values())


def test_reconcile_columns(case_tables):
    rows = {r["pos"]: r for r in ops.reconcile_orders(*case_tables).collect()}
    a = rows[0]
    assert a["orderId"] == "A-01" and a["creationDate"] == "2026-01-31 22:00:00.000"
    assert a["CancellationDate"] is None  # lower-case spelling is ignored
    assert a["cancellationRequestDate"] == "2026-02-01 15:30:22.123"
    assert a["paymentDate"] == "2026-02-01 20:30:22.123" and a["paymentStatus"] == "CAPTURED"
    b = rows[1]
    assert b["success"] and b["paymentStatus"] is None and b["vtexPaymentId"] == "P1"
    e = rows[4]
    assert e["hostname"] is None and e["orderStatus"] is None and not e["success"]
    j = rows[9]
    assert j["vtexPaymentId"] is None and j["paymentStatus"] == "CAPTURED"
    assert sorted(rows) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 101, 102]


def test_summary_percentages(spark, case_tables):
    req, ten, o, p = case_tables
    extra = spark.createDataFrame([("empty", "EM01", "h")], ten.schema)
    s = {r["tenant"]: r for r in ops.order_summary(ops.reconciliation_detail(req, ten, o, p), ten.union(extra)).collect()}
    assert (s["shop"]["total"], s["shop"]["succeeded"], s["shop"]["failed"]) == (13, 5, 8)
    assert (s["shop"]["success_pct"], s["shop"]["failure_pct"]) == (38, 61)
    assert tuple(s["empty"])[1:] == (0, 0, 0, 0, 0)


def test_latest_reply_ties(spark):
    rows = [("t", "X", T0, 503, None), ("t", "X", T0, 200, '{"status": "b"}'),
            ("t", "X", T0, 200, '{"status": "a"}'), ("t", "X", T0 - dt.timedelta(hours=1), 200, '{"status": "z"}'),
            ("t", "Y", T0, 200, None), ("t", "Y", T0, 200, '{"status": "only"}')]
    df = spark.createDataFrame(rows, "tenant string, order_id string, fetched_at timestamp_ntz, http_status int, body string")
    got = {r["order_id"]: r["status"] for r in ops.parse_order_docs(df).collect()}
    assert got == {"X": "a", "Y": "only"}


def test_unknown_tenant_fails(spark, case_tables):
    req, ten, o, p = case_tables
    bad = req.union(spark.createDataFrame([(500, "nowhere", "A-01")], req.schema))
    with pytest.raises(Exception, match="unknown tenant"):
        ops.reconcile_orders(bad, ten, o, p).collect()


def test_orders_csv_round_trip(spark, run_dir):
    base = table_dir("sf0.01")
    back = plans.write_orders_csv(spark, base, run_dir)
    want = plans.report_rows(plans.reconcile_orders(spark, base)).drop("pos") \
        .select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ops.REPORT_COLUMNS])
    assert back.columns == list(ops.REPORT_COLUMNS)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert back.filter(F.col("message").contains("\n")).count() > 0


def test_rows_out_equal_lines_in(spark):
    base = table_dir("odd")
    kept = plans.read_order_ids(spark, base).count()
    assert plans.reconcile_orders(spark, base).count() == kept
    assert plans.reconcile_orders(spark, base).select("pos").distinct().count() == kept


def test_latest_reply_ignores_session_zone_gaps(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    rows = [("t", "X", dt.datetime(2026, 3, 8, 2, 30), 200, '{"status": "at 02:30"}'),
            ("t", "X", dt.datetime(2026, 3, 8, 3, 29, 59), 200, '{"status": "at 03:29:59"}')]
    df = spark.createDataFrame(rows, "tenant string, order_id string, fetched_at timestamp_ntz, http_status int, body string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 does not exist in New York that day; wall-clock order must still hold.
        got = ops.parse_order_docs(df).first()["status"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == "at 03:29:59"


@pytest.mark.parametrize("use", [lambda d: d.count(), lambda d: d.select("pos").collect(), lambda d: d.collect()])
def test_unknown_tenant_fails_whatever_is_read(spark, use):
    requests = spark.createDataFrame([(0, "nobody", "1")], "pos bigint, tenant string, order_id string")
    tenants = spark.createDataFrame([("shop", "S")], "tenant string, company_code string")
    with pytest.raises(Exception, match="unknown tenant"):
        use(ops.resolve_tenant(requests, tenants))


def test_hot_order_is_split_over_tasks(spark):
    """One order id on most request lines: adaptive execution splits its join partition."""
    from tests.compare import plan_text
    base = table_dir("sf0.001")
    read = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    one = read("order_responses").first()
    requests = spark.range(60_000).selectExpr("id AS pos", f"'{one['tenant']}' AS tenant",
                                              f"IF(id % 3 > 0, '{one['order_id']}', CAST(id AS STRING)) AS order_id")
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.coalescePartitions.enabled": "false",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        lines = ops.order_lines(requests.repartition(8), read("tenant_settings"), read("order_responses"))
        lines.collect()
        assert "skew=true" in plan_text(lines)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
