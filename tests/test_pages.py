"""Unpacking stored directory list pages, and the legacy report texts."""

import json

from retail_ops.operators import directory as ops
from retail_ops.sources.pages import memberships_from_pages, roles_from_pages, users_from_pages


def test_users_from_pages_keep_scan_order(spark):
    # Made-up directory pages for the test.
    p0 = {"value": [{"id": "a", "userPrincipalName": "a@x", "accountEnabled": True, "extra": 1},
                    {"id": "b", "displayName": "B"}]}
    p1 = {"value": [{"id": "c", "accountEnabled": False}]}
    pages = spark.createDataFrame([(1, json.dumps(p1)), (0, json.dumps(p0)), (2, '{"value": []}')],
                                  "page_no int, body string")
    got = [(r["pos"], r["id"], r["accountEnabled"]) for r in users_from_pages(pages).orderBy("pos").collect()]
    assert got == [(0, "a", True), (1, "b", None), (2, "c", False)]


def test_memberships_from_pages(spark):
    body = {"value": [{"@odata.type": "#graph.directoryRole", "id": "r1", "displayName": "R"},
                      {"@odata.type": "#graph.group", "id": "g1", "displayName": "G"}]}
    pages = spark.createDataFrame([("u1", 0, json.dumps(body))], "user_id string, page_no int, body string")
    got = [tuple(r) for r in memberships_from_pages(pages).orderBy("pos").collect()]
    assert got == [("u1", 0, "directoryRole", "r1", "R", None), ("u1", 1, "group", "g1", "G", None)]


def test_legacy_labels(spark):
    listed = spark.createDataFrame(
        [(0, "gone@x", "NOT_FOUND", "No existe", None, 0, [])],
        "pos bigint, entry string, status string, label string, userPrincipalName string, "
        "role_count bigint, roles array<string>")
    columns = spark.createDataFrame([(["R"],)], "_names array<string>")
    rec = ops.matrix_records(listed, columns, legacy_labels=True).first()["fields"]
    assert rec == ["Unknown User", "No existe", "0", "No existe"]
    assert ops.matrix_records(listed, columns).first()["fields"][0] == "gone@x"
    lines = ops.missing_user_lines(listed, legacy_labels=True).collect()
    assert [r["text"] for r in lines] == ["Usuario no encontrado"]


def test_roles_from_pages(spark):
    # Made-up role catalogue pages for the test.
    pages = spark.createDataFrame([(0, json.dumps({"value": [{"id": "r1", "displayName": "R", "description": None}]})),
                                   (1, '{"value": [{"id": "r2"}]}')], "page_no int, body string")
    assert [tuple(r) for r in roles_from_pages(pages).orderBy("pos").collect()] == \
        [(0, "r1", "R", None), (1, "r2", None, None)]


def test_memberships_of_two_users_have_their_own_positions(spark):
    body = '{"value": [{"@odata.type": "#x.directoryRole", "id": "r1"}, {"@odata.type": "#x.group", "id": "g"}]}'
    pages = spark.createDataFrame([("u1", 0, body), ("u2", 0, body)], "user_id string, page_no int, body string")
    assert sorted(r["pos"] for r in memberships_from_pages(pages).collect()) == [0, 1, 2, 3]
