"""Reports over several sales views, directory scans and reconciliation runs: laws that they keep, and odd replies."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from retail_ops.operators import audit as audit_ops
from retail_ops.operators.directory import scans
from retail_ops.operators.ranking import running_total
from retail_ops.plans import directory, orders, sales
from retail_ops.session import work_root
from retail_ops.sources.replies import order_documents
from tests.compare import rows_of
from tests.conftest import table_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_views_hold_each_views_own_extract(spark, folder):
    base = table_dir(folder)
    both = sales.sales_extract_all_views(spark, base).cache()
    day = both.first()["partition_date"]
    own = {"invoice_lines": sales.sales_extract(spark, base, day), "casaluna_lines": sales.sales_extract_const_aad(spark, base, day)}
    for view, extract in own.items():
        part = both.where(F.col("sales_view") == view).drop("sales_view", *([] if view == "invoice_lines" else ["source"]))
        assert rows_of(part) == rows_of(extract)
    with pytest.raises(ValueError, match="unknown profiles: x"):
        sales.sales_extract_all_views(spark, base, views={"invoice_lines": "x"})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_history_equals_plain_python(spark, folder):
    base = table_dir(folder)
    lines = sales.sales_extract_backfill(spark, base).where("CUSTOMER_DOCUMENT is not null").collect()
    found = {}
    for r in lines:
        found.setdefault((r["CUSTOMER_DOCUMENT_TYPE"], r["CUSTOMER_DOCUMENT"]), []).append(r)

    def latest(rows, column):
        rows = sorted((r for r in rows if r[column] is not None), key=lambda r: r[column])
        return max(rows, key=lambda r: (r["SALE_DATE"], r["INTERNAL_CODE"]))[column] if rows else None

    want = {k: (len({r["INTERNAL_CODE"] for r in v}), min(r["SALE_DATE"] for r in v), max(r["SALE_DATE"] for r in v),
                latest(v, "CUSTOMER_EMAIL"), latest(v, "CUSTOMER_PHONE")) for k, v in found.items()}
    assert {(r[0], r[1]): tuple(r[2:]) for r in sales.customer_history(spark, base).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_swapped_scans_swap_the_changes(spark, folder):
    base = table_dir(folder)
    days = sorted(r[0] for r in spark.read.parquet(base + "/directory_replies.parquet").select("scan_date").distinct().collect())
    there = rows_of(directory.directory_role_changes(spark, base))
    back = rows_of(directory.directory_role_changes(spark, base, days[-1], days[-2]))
    swap = {"granted": "removed", "removed": "granted", "joined": "left", "left": "joined", "both": "both"}
    assert there and there == sorted(((*r[:3], swap[r[3]], swap[r[4]]) for r in back), key=repr)
    assert directory.directory_role_changes(spark, base, days[0], days[0]).isEmpty()


def test_role_changes_leave_out_users_with_unknown_roles(spark):
    # replies made up for the test
    old, new = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    page = lambda *ids: json.dumps({"value": [{"id": i} for i in ids] + [None, "x", {"id": None}]})
    roles = lambda *ids: json.dumps({"value": [{"@odata.type": scans.ROLE_TYPE, "id": i, "displayName": f"role {i}"} for i in ids]})
    rows = [(1, old, "users", None, 200, page("a", "b", "c")), (2, new, "users", None, 200, page("a", "b", "d")),
            (3, old, "memberOf", "a", 200, roles("1", "1", "2")), (4, new, "memberOf", "a", 200, roles("2", "3")),
            (5, old, "memberOf", "b", 200, roles("1")), (6, new, "memberOf", "b", 200, "{'value': []}"),
            (7, old, "memberOf", "c", 200, roles("4")), (8, new, "memberOf", "d", 200, roles("5")),
            (9, new, "memberOf", "b", 500, None), (10, new, "memberOf", "b", 200, '{"value": "[]"}')]
    read = scans.read_replies(spark.createDataFrame(
        rows, "pos bigint, scan_date date, resource string, user_id string, http_status int, body string"))
    assert {r["pos"] for r in scans.unusable_replies(read).collect()} == {6, 9, 10}
    got = {tuple(r) for r in scans.role_changes(scans.directory_scans(read), old, new).collect()}
    assert got == {("a", "1", "role 1", "removed", "both"), ("a", "3", "role 3", "granted", "both"),
                   ("c", "4", "role 4", "removed", "left"), ("d", "5", "role 5", "granted", "joined")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcome_changes_compare_line_by_line(spark, folder):
    base = table_dir(folder)
    day = dt.datetime(2026, 1, 1)
    changed = orders.order_reconciliation_changes(spark, base, day)
    now = {(r["pos"], r["orderId"], r["outcome"]) for r in orders.order_outcome(spark, base).collect()}
    assert {(r["pos"], r["orderId"], r["outcome_after"]) for r in changed.collect()} <= now
    assert orders.order_reconciliation_changes(spark, base, day, day).isEmpty()
    back = orders.order_reconciliation_changes(spark, base, None, day)
    assert rows_of(changed) == rows_of(back.select("pos", "orderId", "outcome_after", "outcome_before", "success_after", "success_before"))


def test_running_total_of_one_large_group(spark):
    work_root(spark)
    rows = spark.range(20_000, numPartitions=8).select(F.when(F.col("id") % 10 == 0, F.col("id") % 3).alias("g"), (-F.col("id")).alias("at"))
    got = running_total(rows, ["g"], [F.desc("at")], F.lit(1), "n").collect()
    for group in (None, 0, 1, 2):
        mine = sorted((-r["at"], r["n"]) for r in got if r["g"] == group)
        assert [n for _, n in mine] == list(range(len(mine))) and mine


def test_order_documents_with_parts_of_another_shape(spark):
    # bodies made up for the test
    bodies = {'{"status":"x","paymentData":"n/a"}': True, "{'status':'x'}": False, '{"status":"x"} junk': False,
              '{"status":"x","cancellationData":[1],"cancellationRequests":{}}': True, "[]": False}
    rows = [("t", b, dt.datetime(2026, 1, 1), 200, b) for b in bodies]
    current = spark.createDataFrame(rows, "tenant string, order_id string, fetched_at timestamp_ntz, http_status int, body string")
    assert {r["order_id"]: r["usable"] for r in order_documents(current).collect()} == bodies


def test_account_profile_keeps_numbers_as_written(spark):
    # an account export made up for the test
    export = '{"users":[{"localId":"a, 5, \\"7\\"","createdAt":1761234567890.0,"validSince":17,"disabled":false}]}'
    obs = spark.createDataFrame([("r", 1, "FSA-002", {"response": export})], "run_id string, seq int, check_id string, attributes map<string,string>")
    row = audit_ops.account_profile(obs).first()
    assert (row["localId"], row["createdAt"], row["validSince"], row["disabled"]) == ('a, 5, "7"', "1761234567890.0", "17", False)
