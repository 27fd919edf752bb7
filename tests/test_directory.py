"""Directory audit on hand-built users, memberships and errors."""

from retail_ops.operators import directory as ops
from retail_ops.plans import directory as plans
from tests.conftest import table_dir

USERS = "pos bigint, id string, userPrincipalName string, displayName string, department string, " \
        "jobTitle string, accountEnabled boolean, mail string"
MEMBERS = "user_id string, pos bigint, member_type string, id string, displayName string, description string"


def _inputs(spark, roles):
    # Made-up directory users for the test.
    users = spark.createDataFrame([
        (1, "u1", "Ana@corp.example", "Ana", "Ventas", None, True, None),
        (2, "u2", None, None, "", None, None, None),
        (3, "u1", "dup@corp.example", "Dup", "X", None, False, None)], USERS)
    members = spark.createDataFrame(roles, MEMBERS)
    entries = spark.createDataFrame([(0, " ana@CORP.example\t"), (1, "u2"), (2, "#u1"), (3, "gone"),
                                     (4, "broken"), (5, "  "), (6, "u2")], "pos bigint, user_ref string")
    errors = spark.createDataFrame([("gone", "user", 404, "x"), ("broken", "user", 503, "down"),
                                    ("u2", "roles", 503, "timeout")],
                                   "user_ref string, stage string, http_status int, message string")
    return ops.read_user_ids(entries), users, members, errors


def test_matrix_shares_columns_and_counts_assignments(spark):
    roles = [("u1", 1, "directoryRole", "r1", "A B", None), ("u1", 2, "directoryRole", "r2", "A.B", "d"),
             ("u1", 3, "group", "g", "Grupo", None), ("u2", 4, "directoryRole", "r1", "A B", None),
             ("u2", 5, "directoryRole", None, "Z", None)]
    listed = ops.audit_listed_users(*_inputs(spark, roles))
    rows = {r["pos"]: r for r in listed.collect()}
    assert sorted(rows) == [0, 1, 3, 4, 6]
    assert rows[0]["status"] == "EXISTS" and rows[0]["roles"] == ["A B", "A.B"] and rows[0]["role_count"] == 2
    assert rows[1]["userPrincipalName"] == "" and rows[1]["accountEnabled"] is False
    assert rows[1]["roles_complete"] is False and rows[0]["roles_complete"] is True
    assert rows[3]["label"] == "No existe" and rows[4]["label"] == "Error" and rows[4]["roles"] == []
    cols = ops.matrix_columns(listed)
    assert cols.first()["_names"] == ["A_B"]
    m = {(r["pos"], r["role_column"]): r for r in ops.role_matrix(listed, cols).collect()}
    assert m[(0, "A_B")]["cell"] == "✓" and m[(0, "A_B")]["Total_Roles"] == 2
    assert m[(0, "A_B")]["Usuario"] == "Ana@corp.example"
    assert m[(3, "A_B")]["cell"] == "No existe" and m[(3, "A_B")]["Usuario"] == "gone"
    assert m[(4, "A_B")]["cell"] == "Error" and m[(4, "A_B")]["Total_Roles"] == 0


def test_no_roles_gives_single_column(spark):
    listed = ops.audit_listed_users(*_inputs(spark, [("u9", 1, "group", "g", "G", None)]))
    assert ops.matrix_columns(listed).first()["_names"] == ["Sin_Roles_Encontrados"]


def test_assignments_versus_holders(spark):
    roles = [("u1", 1, "directoryRole", "r1", "R", None), ("u1", 2, "directoryRole", "r1", "R", None)]
    _, users, members, _ = _inputs(spark, roles)
    long = ops.user_role_rows(ops.normalize_users(users), ops.normalize_roles(members))
    assert ops.role_distribution(long).collect()[0]["assignments"] == 2
    rep = ops.role_reports(long).collect()[0]
    assert rep["holders"] == 1 and rep["holder_names"] == ["Ana"]


def test_matrix_csv_reassembles_long_form(spark, run_dir):
    base = table_dir("sf0.01")
    recs = plans.write_role_matrix_csv(spark, base, run_dir)
    long = plans.role_matrix(spark, base)
    header = [r["value"] for r in recs.filter("rec_no = 0").orderBy("field_no").collect()]
    cols = [r["role_column"] for r in long.select("role_column", "col_index").distinct().orderBy("col_index").collect()]
    assert header == ["Usuario", "Estatus", "Total_Roles"] + cols
    n_entries = plans.read_user_ids(spark, base).count()
    assert recs.select("rec_no").distinct().count() == n_entries + 1
    first = long.orderBy("pos").first()
    rec1 = {r["field_no"]: r["value"] for r in recs.filter("rec_no = 1").collect()}
    assert rec1[1] == first["Usuario"] and rec1[2] == first["Estatus"]


def test_status_counts_law(spark):
    c = plans.user_status_counts(spark, table_dir("odd")).first()
    assert c["existing"] + c["not_found"] + c["errors"] == c["total"]


def test_missing_users_file(spark, run_dir):
    base = table_dir("sf0.01")
    lines = plans.write_missing_users(spark, base, run_dir).orderBy("line_no").collect()
    missing = plans.missing_users(spark, base).orderBy("pos").collect()
    assert [r["text"] for r in lines] == [r["entry"] for r in missing]


def test_case_variants_stay_separate_matrix_columns(spark, run_dir):
    from retail_ops.sinks.csv import read_csv_records, write_csv_records
    roles = [("u1", 1, "directoryRole", "r1", "Admin", None), ("u1", 2, "directoryRole", "r2", "admin", None),
             ("u1", 3, "directoryRole", "r3", "Usuario", None)]
    listed = ops.audit_listed_users(*_inputs(spark, roles))
    cols = ops.matrix_columns(listed)
    names = cols.first()["_names"]
    assert names == ["Admin", "Usuario", "admin"]
    header = [*ops.MATRIX_FIXED, *names]
    write_csv_records(spark, header, ops.matrix_records(listed, cols), run_dir + "/m")
    recs = read_csv_records(spark, run_dir + "/m", len(header))
    assert [r["value"] for r in recs.filter("rec_no = 0").orderBy("field_no").collect()] == header
    first = [r["value"] for r in recs.filter("rec_no = 1").orderBy("field_no").collect()]
    assert first == ["Ana@corp.example", "Existe", "3", "✓", "✓", "✓"]


def test_user_roles_csv_round_trip(spark, run_dir):
    base = table_dir("sf0.01")
    back = plans.write_user_roles_csv(spark, base, run_dir)
    lists = {r["id"]: (r["assigned_roles"], str(r["role_count"])) for r in plans.user_role_list(spark, base).collect()}
    got = {r["User ID"]: (r["Assigned Roles"], r["Role Count"]) for r in back.collect()}
    assert got == lists


def test_matrix_has_no_column_limit(spark):
    roles = [("u1", i, "directoryRole", f"r{i}", f"Role{i:05d}", None) for i in range(25_000)]
    listed = ops.audit_listed_users(*_inputs(spark, roles))
    cells = ops.role_matrix(listed, ops.matrix_columns(listed)).filter("pos = 0")
    assert cells.count() == 25_000 and cells.filter(f"cell = '{ops.HOLDS_MARK}'").count() == 25_000
