"""Which stored reply bodies count, and how replies and memberships are narrowed before a shuffle."""

import datetime as dt

import pytest

from retail_ops.operators import joins
from retail_ops.operators import orders as order_ops
from retail_ops.operators.directory import scans
from retail_ops.plans import directory, orders
from tests.compare import plan_text
from tests.conftest import table_dir

NOW = dt.datetime(2026, 1, 1)
# Made up for the test; most are broken on purpose.
OBJECTS = ['{"status":"x"}', ' \n{"status":"x","value":[]} ', '{"status":"x","value":["é\\u00e9",{"a":[1,null]}]}']
BROKEN = ['{"status":"x"} junk}', '{"status":"x"} {}', '{"a":1}}', '{"status":NaN,"value":[]}', '{"status":"x"},{}', '{"status":"x"}] {}',
          '[{"status":"x"}]', "{'status':'x'}", '{"status":"x"', '{"status":"x",}', '{"status":"a\nb"}', '"{}"', "null", "5", " ", "", None]


def _replies(spark, first, extra):
    rows = [(first, str(i), NOW, 200, body) for i, body in enumerate(OBJECTS + BROKEN)] + [(first, "failed", NOW, 500, OBJECTS[0])]
    return spark.createDataFrame(rows, f"{extra} string, order_id string, fetched_at timestamp_ntz, http_status int, body string")


def test_only_whole_json_objects_are_documents(spark):
    whole = {str(i) for i in range(len(OBJECTS))}
    docs = order_ops.parse_order_docs(_replies(spark, "shop", "tenant")).collect()
    assert len(docs) == len(OBJECTS + BROKEN) + 1
    assert {r.order_id for r in docs if r.usable} == whole == {r.order_id for r in docs if r.status == "x"}
    pays = order_ops.parse_payment_docs(_replies(spark, "SH01", "company_code")).collect()
    assert {r.order_id for r in pays if r.usable} == whole == {r.order_id for r in pays if r.status == "x"}
    read = scans.read_replies(_replies(spark, "users", "resource")).collect()
    assert {r.order_id: r["items"] for r in read if r["items"] is not None} == {"1": [], "2": ["éé", '{"a":[1,null]}']}


@pytest.mark.parametrize("bits", [26, 7])
def test_a_key_set_keeps_every_listed_row_and_few_others(spark, monkeypatch, bits):
    monkeypatch.setattr(joins, "KEY_SET_BITS", bits)
    rows = spark.range(5000).selectExpr("id % 1000 a", "cast(id as string) b", "id * 2 _bits")
    keys = spark.range(0, 5000, 100).selectExpr("id % 1000 x", "cast(id as string) y").union(spark.sql("select null, 'z'"))
    kept = joins.keep_listed(rows, ["a", "b"], keys.union(keys))
    assert kept.columns == rows.columns
    found = {r.b for r in kept.collect()}
    assert {str(i) for i in range(0, 5000, 100)} <= found and len(found) == kept.count() < (60 if bits == 26 else 5000)
    assert joins.keep_listed(rows, ["b"], keys.select("y").limit(0)).isEmpty()


def _above_the_scan(plan, table_column):
    """Names of the operators that lead up from the scan of the table holding ``table_column`` to the first shuffle."""
    lines = plan.split("\n\n\n")[0].splitlines()
    tree = [(len(line) - len(line.lstrip(" :+-*")), line.strip(" :+-*")) for line in lines]
    details = {part.split(")")[0].strip("( \n"): part for part in plan.split("\n\n") if part.lstrip().startswith("(")}
    for at, (depth, line) in enumerate(tree):
        number = line.rsplit("(", 1)[-1].strip(") ")
        if line.startswith("Scan parquet") and table_column in details.get(number, ""):
            names = []
            for upper, above in reversed(tree[:at]):
                if upper < depth:
                    depth = upper
                    names.append(above.split(" ")[0])
                    if names[-1] == "Exchange":
                        yield names
                        break


def test_replies_and_memberships_are_narrowed_and_reduced_before_the_first_shuffle(spark):
    base, threshold = table_dir("sf0.001"), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for a list of any length
    try:
        plans = [(orders.reconcile_orders(spark, base), "body#"), (directory.audit_listed_users(spark, base), "member_type#")]
        for df, column in plans:
            paths = list(_above_the_scan(plan_text(df), column))
            assert paths
            for path in paths:
                assert "BroadcastHashJoin" in path and any("Aggregate" in step for step in path), path
    finally:
        spark.conf.set(threshold, before)
