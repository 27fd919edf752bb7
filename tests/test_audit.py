"""Audit checks on hand-built observations."""

import datetime as dt

from retail_ops.operators import audit as ops
from tests.conftest import table_dir

OBS = "run_id string, suite string, target string, seq int, check_id string, has_token boolean, " \
      "http_status int, fallback_status int, payload_count int, error string, " \
      "attributes map<string,string>, observed_at timestamp_ntz"
T = dt.datetime(2026, 1, 1)


def _obs(spark, rows):
    return spark.createDataFrame([r + ({}, T) for r in rows], OBS)


def test_refused_sign_in_is_critical_but_not_compromised(spark):
    obs = _obs(spark, [("r1", "FSA", "b", 1, "FSA-001", False, 401, None, None, None),
                       ("r1", "FSA", "b", 2, "FSA-004", True, 200, None, None, None),
                       ("r2", "FSA", "b", 1, "FSA-001", None, None, None, None, "boom")])
    s = {r["run_id"]: r for r in ops.audit_summary(ops.gated_checks(obs)).collect()}
    assert (s["r1"]["total_tests"], s["r1"]["overall_risk"], s["r1"]["compromised"]) == (1, "CRITICAL", False)
    assert (s["r2"]["overall_risk"], s["r2"]["critical"]) == ("MEDIUM", 0)


def test_signed_in_run_keeps_dependents_and_lists_permissions(spark):
    obs = _obs(spark, [("r", "FSA", "b", 1, "FSA-001", True, 200, None, 1, None),
                       ("r", "FSA", "b", 1, "FSA-001", True, 200, None, 1, None),
                       ("r", "FSA", "b", 2, "FSA-002", True, 200, None, 0, None),
                       ("r", "FSA", "b", 3, "FSA-003", True, 403, 404, None, None),
                       ("r", "FSA", "b", 4, "FSA-004", True, 403, None, None, None),
                       ("r", "FSA", "b", 5, "FSA-005", False, 200, None, None, None)])
    res = {r["check_id"]: (r["status"], r["risk"]) for r in ops.gated_checks(obs).collect()}
    assert res == {"FSA-001": ("SUCCESS", "CRITICAL"), "FSA-002": (None, "MEDIUM"),
                   "FSA-003": ("SUCCESS", "MEDIUM"), "FSA-004": ("FAILED", "MEDIUM"),
                   "FSA-005": ("SKIPPED", "HIGH")}
    perms = ops.permissions_found(ops.gated_checks(obs)).first()["permissions"]
    assert perms == ["AUTHENTICATION_TEST", "READ_PERMISSION_TEST"]
    s = ops.audit_summary(ops.gated_checks(obs)).first()
    assert (s["total_tests"], s["unauthorized_access"], s["confirmed_risk"]) == (5, 2, "CRITICAL")


def test_report_has_no_secret(spark, run_dir):
    from retail_ops.plans import audit as plans
    base = table_dir("sf0.01")
    plans.write_audit_json(spark, base, run_dir)
    raw = spark.read.text(run_dir + "/reports").collect()
    secrets = {v for r in spark.read.parquet(base + "/check_observations.parquet").collect()
               for k, v in r["attributes"].items() if k in ops.mask_attributes.__globals__["SECRET_KEYS"]}
    text = "\n".join(r[0] for r in raw)
    assert secrets and not any(s in text for s in secrets)


def test_exposed_folders_only_from_compromised_runs(spark):
    from retail_ops.plans import audit as plans
    base = table_dir("sf0.01")
    got = plans.exposed_listing_folders(spark, base)
    compromised = plans.audit_summary(spark, base).filter("compromised").count()
    assert got.count() > 0 and compromised > 0
    assert got.filter("objects < listings").count() == 0
