"""Array- and map-valued outputs checked against plain-Python versions read straight from Parquet."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from retail_ops.plans import audit, directory
from tests.conftest import table_dir

SECRETS = {"idToken", "refreshToken", "apiKey", "password"}


def _rows(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _directory(base):
    users = {}
    for u in sorted(_rows(base, "directory_users"), key=lambda r: r["pos"]):
        if u["id"] is not None and u["id"] not in users:
            users[u["id"]] = u
    roles = defaultdict(list)
    for m in sorted(_rows(base, "role_memberships"), key=lambda r: r["pos"]):
        if m["member_type"] == "directoryRole" and m["id"] is not None and m["displayName"] is not None:
            roles[m["user_id"]].append(m)
    return users, roles


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_role_reports_and_departments(spark, folder):
    base = table_dir(folder)
    users, roles = _directory(base)
    want_names, want_desc, want_dept = defaultdict(list), {}, defaultdict(lambda: defaultdict(set))
    for uid, u in sorted(users.items(), key=lambda kv: kv[1]["pos"]):
        seen = set()
        for m in roles.get(uid, []):
            name = m["displayName"]
            want_desc.setdefault(name, m["description"] or "")
            if name not in seen:
                seen.add(name)
                want_names[name].append(u["displayName"] or "")
            if u["department"]:
                want_dept[name][u["department"]].add(uid)
    got = {r["role_name"]: r for r in directory.role_reports(spark, base).collect()}
    assert set(got) == set(want_names)
    for name, r in got.items():
        assert r["holder_names"] == want_names[name] and r["holders"] == len(want_names[name])
        assert r["description"] == want_desc[name]
    depts = {r["role_name"]: r["by_department"] for r in directory.role_department_counts(spark, base).collect()}
    assert depts == {n: {d: len(s) for d, s in want_dept[n].items()} for n in want_names}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nested_roles_and_directory_summary(spark, folder):
    base = table_dir(folder)
    users, roles = _directory(base)
    got = {r["id"]: [x["roleName"] for x in r["assignedRoles"]]
           for r in directory.nest_user_roles(spark, base).collect()}
    assert got == {uid: [m["displayName"] for m in roles.get(uid, [])] for uid in users}
    s = directory.analyze_directory(spark, base).first()
    active = sum(1 for u in users.values() if u["accountEnabled"])
    dist = defaultdict(int)
    for uid in users:
        for m in roles.get(uid, []):
            dist[m["displayName"]] += 1
    depts = defaultdict(int)
    for u in users.values():
        if u["department"]:
            depts[u["department"]] += 1
    assert (s["total_users"], s["active_users"], s["inactive_users"]) == (len(users), active, len(users) - active)
    assert s["role_distribution"] == dict(dist) and s["unique_roles"] == len(dist)
    assert s["departments"] == dict(depts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listed_users_roles(spark, folder):
    base = table_dir(folder)
    _, roles = _directory(base)
    for r in directory.audit_listed_users(spark, base).collect():
        if r["status"] == "EXISTS":
            assert r["roles"] == [m["displayName"] for m in roles.get(r["userId"], [])]
            assert r["role_count"] == len(r["roles"])
        else:
            assert r["roles"] == [] and r["role_count"] == 0 and r["userId"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_masked_attributes_and_report_results(spark, folder):
    base = table_dir(folder)
    obs = _rows(base, "check_observations")
    distinct = {}
    for o in obs:
        key = tuple((k, tuple(sorted(dict(v).items())) if k == "attributes" else v) for k, v in sorted(o.items()))
        distinct[key] = o
    want = []
    for o in distinct.values():
        masked = {}
        for k, v in dict(o["attributes"]).items():
            if k in SECRETS:
                v = "********"
            elif k == "content" and v is not None and len(v) > 100:
                v = v[:100] + "..."
            masked[k] = v
        want.append((o["run_id"], o["seq"], o["check_id"], tuple(sorted(masked.items()))))
    got = [(r["run_id"], r["seq"], r["check_id"], tuple(sorted(r["attributes"].items())))
           for r in audit.mask_attributes(spark, base).collect()]
    assert sorted(got) == sorted(want)
    gated = defaultdict(list)
    for r in audit.gate_checks(spark, base).collect():
        gated[r["run_id"]].append((r["seq"], r["check_id"], r["type"], r["status"], r["risk"]))
    for r in audit.audit_report(spark, base).collect():
        assert [tuple(x) for x in r["results"]] == sorted(gated[r["run_id"]], key=lambda t: (t[0], t[1]))


def _render(v):
    if v is None:
        return "NULL"
    s = str(v)
    return s[:27] + "..." if len(s) > 30 else s


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_role_matrix_long_form(spark, folder):
    base = table_dir(folder)
    listed = directory.audit_listed_users(spark, base).collect()
    cols = sorted({n.replace(" ", "_").replace(".", "_") for r in listed if r["status"] == "EXISTS"
                   for n in r["roles"]}) or ["Sin_Roles_Encontrados"]
    want = set()
    for r in listed:
        mapped = {n.replace(" ", "_").replace(".", "_") for n in r["roles"]}
        exists = r["status"] == "EXISTS"
        for i, c in enumerate(cols, start=1):
            cell = ("✓" if c in mapped else "") if exists else r["label"]
            want.add((r["pos"], c, i, r["userPrincipalName"] if exists else r["entry"], r["label"],
                      r["role_count"] if exists else 0, cell))
    got = {tuple(x) for x in directory.role_matrix(spark, base).collect()}
    assert got == want


def test_report_cells_and_tsv_lines(spark, run_dir):
    from retail_ops.plans import sales
    base = table_dir("sf0.01")
    rows = _rows(base, "invoice_lines")
    got = sorted(tuple(r)[2:5] for r in sales.render_cells(spark, base).collect())
    want = sorted((_render(r["product_name"]), _render(r["sale_store_name"]), _render(r["category_name"]))
                  for r in rows)
    assert got == want
    extract = sales.sales_extract(spark, base).collect()
    lines = sales.write_sales_tsv(spark, base, None, run_dir).collect()
    body = sorted(r["text"] for r in lines if r["line_no"] > 2)

    def cell(v):
        if v is None:
            return "NULL"
        return _render(v.isoformat() if hasattr(v, "isoformat") else v)

    control = "".join(chr(c) for c in range(33))
    assert body == sorted("\t".join(cell(v) for v in r).strip(control) for r in extract)
