"""Plan properties and invariants of the jobs."""

import inspect

import pytest
from pyspark.sql import functions as F

from retail_ops.operators import audit as audit_ops
from retail_ops.operators import orders as order_ops
from retail_ops.plans import audit, directory, orders, sales
from retail_ops.sources.tables import read_table
from tests.compare import assert_same, plan_text, rows_of
from tests.conftest import table_dir

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _jobs():
    for module in (orders, sales, directory, audit):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "run_", "write_", "rewrite_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and name != "sales_extract_backfill":
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


@pytest.mark.parametrize("name,fn", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_no_python_in_plan(spark, name, fn):
    plan = plan_text(fn(spark, table_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_reconciliation_does_not_depend_on_partitioning(spark):
    base = table_dir("odd")
    t = [read_table(spark, base, n) for n in ("order_requests", "tenant_settings", "order_responses",
                                              "payment_responses")]
    a = rows_of(order_ops.reconcile_orders(*t))
    shuffled = [t[0].repartition(7), t[1], t[2].repartition(5, "body"), t[3].repartition(3)]
    assert_same(a, rows_of(order_ops.reconcile_orders(*shuffled)))


def test_audit_summary_does_not_depend_on_partitioning(spark):
    obs = read_table(spark, table_dir("odd"), "check_observations")
    a = rows_of(audit_ops.audit_summary(audit_ops.gated_checks(obs)))
    b = rows_of(audit_ops.audit_summary(audit_ops.gated_checks(obs.repartition(6, "seq"))))
    assert_same(a, b)


def test_summary_laws(spark):
    base = table_dir("odd")
    s = orders.order_summary(spark, base)
    assert s.filter(F.col("succeeded") + F.col("failed") != F.col("total")).count() == 0
    assert s.agg(F.sum("total")).first()[0] == orders.read_order_ids(spark, base).count()
    d = directory.analyze_directory(spark, base).first()
    assert sum(d["role_distribution"].values()) == directory.normalize_roles(spark, base) \
        .join(directory.normalize_users(spark, base).select(F.col("id").alias("user_id")), "user_id").count()
    assert sum(d["departments"].values()) <= d["total_users"]
    reports = {r["role_name"]: r["holders"] for r in directory.role_reports(spark, base).collect()}
    for r in directory.role_distribution(spark, base).collect():
        assert r["assignments"] >= reports[r["role_name"]]


def test_first_objects_limits_each_listing_before_the_shuffle(spark):
    plan = plan_text(audit.first_objects(spark, table_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
