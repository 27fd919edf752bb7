"""Directory audit: resolve a user list, build the user-by-role matrix and role statistics.

Two input shapes feed everything here:

* a user list ``(pos, user_ref)`` whose entries are object ids or principal
  names, resolved against the directory (``lookup_users``), and
* the whole directory: one row per user and one row per membership, nested
  into users with ordered role lists (``nest_user_roles``) or kept long
  (``user_role_rows``) for statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from retail_ops.operators.joins import keep_listed, spread
from retail_ops.operators.ranking import running_total
from retail_ops.functions.text import role_column_name, trim_control

DIRECTORY_ROLE = "directoryRole"

# Status of a listed user and its display label.
EXISTS, NOT_FOUND, ERROR = "EXISTS", "NOT_FOUND", "ERROR"
LABELS = {EXISTS: "Existe", NOT_FOUND: "No existe", ERROR: "Error"}
# Error texts that mean the user does not exist (matched case-sensitively).
NOT_FOUND_MARKERS = ("does not exist", "ResourceNotFound")

# Fixed leading columns of the role matrix, and its only column when no
# listed user holds a role.
MATRIX_FIXED = ("Usuario", "Estatus", "Total_Roles")
NO_ROLES_COLUMN = "Sin_Roles_Encontrados"
HOLDS_MARK = "✓"
# Texts printed instead of the listed id when legacy_labels is set: the
# matrix user name of a failed lookup, and each line of the missing list.
LEGACY_UNKNOWN_USER = "Unknown User"
LEGACY_MISSING_LINE = "Usuario no encontrado"


# ---------------------------------------------------------------- user lists

def read_user_ids(requests: DataFrame) -> DataFrame:
    """List entries: trimmed, blanks and lines starting with '#' dropped, order and repeats kept."""
    t = trim_control(F.col("user_ref"))
    return (requests.select("pos", t.alias("user_ref"))
            .filter((F.length("user_ref") > 0) & ~F.col("user_ref").startswith("#")))


# An entry is looked up as an exact id (kind 0) and as a lower-cased principal name (kind 1).
def _entry_keys() -> list[Column]:
    return [F.struct(F.lit(0).alias("_kind"), F.col("user_ref").alias("_key")),
            F.struct(F.lit(1).alias("_kind"), F.lower("user_ref").alias("_key"))]


def _listed_keys(entries: DataFrame, users: DataFrame, payload: Column) -> DataFrame:
    """The ids and principal names of users as ``_kind``, ``_key`` and ``payload``, with few that the list does not hold."""
    keyed = users.filter(F.col("id").isNotNull())
    keys = keyed.select(F.lit(0).alias("_kind"), F.col("id").alias("_key"), payload) \
        .unionByName(keyed.filter(F.col("userPrincipalName").isNotNull()).select(
            F.lit(1).alias("_kind"), F.lower("userPrincipalName").alias("_key"), payload))
    return keep_listed(keys, ["_kind", "_key"], entries.select(F.explode(F.array(*_entry_keys())).alias("_p")).select("_p.*"))


def _resolve(entries: DataFrame, users: DataFrame, errors: DataFrame | None,
             carry: tuple[str, ...]) -> DataFrame:
    """Match entries to users and (optionally) to recorded lookup errors in one join.

    Each entry is probed as an exact id (kind 0), as a lower-cased principal
    name (kind 1) and, when ``errors`` is given, as the listed text of a
    failed call (kind 2), against one key table holding all three kinds.
    This replaces a join on ``id = e OR lower(upn) = lower(e)``, which Spark
    could only run as a nested loop, and a second join for the errors.  One
    aggregate per entry then keeps the matched user with the smallest pos
    (an id match beats a principal match of the same user), carrying the
    ``carry`` columns along, and folds the error flags.
    """
    kinds = _entry_keys()
    payload = F.struct(F.col("pos").alias("user_pos"), F.col("id").alias("user_id"), *[F.col(c) for c in carry])
    # One row per key (the user with the smallest pos), reduced before the shuffle, so the probe join never
    # pairs an entry with many rows.
    keys = _listed_keys(entries, users, payload.alias("_u")).groupBy("_kind", "_key").agg(F.min("_u").alias("_u")) \
        .select("_kind", "_key", *[F.col(f"_u.{c}").alias(c) for c in ("user_pos", "user_id", *carry)])
    flags = []
    if errors is not None:
        nf = F.col("http_status") == 404
        for m in NOT_FOUND_MARKERS:
            nf = nf | F.coalesce(F.col("message").contains(m), F.lit(False))
        user_stage = F.col("stage") == "user"
        error_keys = errors.groupBy(F.lit(2).alias("_kind"), F.col("user_ref").alias("_key")).agg(
            F.max(user_stage & nf).alias("_nf"), F.max(user_stage).alias("_err"),
            F.max(F.col("stage") == "roles").alias("_roles_err"))
        keys = keys.unionByName(error_keys, allowMissingColumns=True)
        kinds.append(F.struct(F.lit(2).alias("_kind"), F.col("user_ref").alias("_key")))
        flags = [F.coalesce(F.max("_nf"), F.lit(False)).alias("_user_not_found"),
                 F.coalesce(F.max("_err"), F.lit(False)).alias("_user_error"),
                 F.coalesce(F.max("_roles_err"), F.lit(False)).alias("_roles_failed")]
    probes = entries.select("pos", F.col("user_ref").alias("entry"), F.explode(F.array(*kinds)).alias("_p")) \
        .select("pos", "entry", "_p._kind", "_p._key")
    hits = probes.join(keys, ["_kind", "_key"], "left")
    best = F.min(F.when(F.col("user_pos").isNotNull(),
                        F.struct("user_pos", "_kind", "user_id", *carry))).alias("_m")
    res = hits.groupBy("pos", "entry").agg(best, *flags)
    return res.select("pos", "entry", F.col("_m.user_id").alias("user_id"),
                      F.col("_m.user_pos").alias("user_pos"),
                      F.when(F.col("_m._kind") == 0, F.lit("id"))
                      .when(F.col("_m._kind") == 1, F.lit("principal")).alias("matched_by"),
                      *[F.col(f"_m.{c}").alias(c) for c in carry],
                      *(["_user_not_found", "_user_error", "_roles_failed"] if errors is not None else []))


def lookup_users(entries: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve each entry to a directory user by exact object id or by principal name ignoring case."""
    return _resolve(entries, users, None, ())


def user_status(entries: DataFrame, users: DataFrame, errors: DataFrame,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Entries with their match, status, label and whether the role listing failed."""
    df = _resolve(entries, users, errors, carry)
    status = (F.when(F.col("user_id").isNotNull(), F.lit(EXISTS))
              .when(F.col("_user_not_found"), F.lit(NOT_FOUND))
              .when(F.col("_user_error"), F.lit(ERROR))
              .otherwise(F.lit(NOT_FOUND)))
    label = F.create_map(*[F.lit(x) for kv in LABELS.items() for x in kv])[status]
    return df.select("pos", "entry", status.alias("status"), label.alias("label"),
                     "user_id", "user_pos", "matched_by", *carry, "_roles_failed")


def user_status_counts(status: DataFrame) -> DataFrame:
    """One row: entries in total and by status (repeated entries count each time)."""
    s = F.col("status")
    return status.agg(F.count(F.lit(1)).alias("total"), F.count_if(s == EXISTS).alias("existing"),
                      F.count_if(s == NOT_FOUND).alias("not_found"), F.count_if(s == ERROR).alias("errors"))


def missing_users(status: DataFrame) -> DataFrame:
    """Entries whose status is NOT_FOUND (lookup errors left out)."""
    return status.filter(F.col("status") == NOT_FOUND).select("pos", "entry")


def missing_user_lines(status: DataFrame, legacy_labels: bool = False) -> DataFrame:
    """Lines of the missing-user list ``(pos, text)``: the listed text, or the legacy line."""
    text = F.lit(LEGACY_MISSING_LINE) if legacy_labels else F.col("entry")
    return missing_users(status).select("pos", text.alias("text"))


# ---------------------------------------------------------------- whole directory

def normalize_users(users: DataFrame) -> DataFrame:
    """One row per non-null id (smallest pos wins) with defaults for missing fields."""
    first = F.min(F.struct("pos", "userPrincipalName", "displayName", "department", "jobTitle",
                           "accountEnabled")).alias("_u")
    df = users.filter(F.col("id").isNotNull()).groupBy("id").agg(first)
    return df.select(F.col("_u.pos").alias("pos"), "id",
                     F.coalesce(F.col("_u.userPrincipalName"), F.lit("")).alias("userPrincipalName"),
                     F.coalesce(F.col("_u.displayName"), F.lit("")).alias("displayName"),
                     F.col("_u.department").alias("department"),
                     F.col("_u.jobTitle").alias("jobTitle"),
                     F.coalesce(F.col("_u.accountEnabled"), F.lit(False)).alias("accountEnabled"))


def scan_memberships(memberships: DataFrame) -> DataFrame:
    """Directory-role memberships only; groups and other member types are left out."""
    return memberships.filter(F.col("member_type") == DIRECTORY_ROLE) \
        .select("user_id", "pos", "id", "displayName", "description")


def normalize_roles(memberships: DataFrame) -> DataFrame:
    """Role assignments with id and name, description defaulted, assignment type Direct."""
    return (scan_memberships(memberships)
            .filter(F.col("id").isNotNull() & F.col("displayName").isNotNull())
            .select("user_id", "pos", F.col("id").alias("roleId"), F.col("displayName").alias("roleName"),
                    F.coalesce(F.col("description"), F.lit("")).alias("roleDescription"),
                    F.lit("Direct").alias("assignmentType"),
                    F.lit(None).cast("string").alias("assignedThrough")))


def scan_roles(memberships: DataFrame) -> DataFrame:
    """Role catalogue stand-in: per distinct role id, the name and description of its first row."""
    first = F.min_by(F.struct("displayName", "description"), F.col("pos")).alias("_r")
    return (scan_memberships(memberships).filter(F.col("id").isNotNull())
            .groupBy("id").agg(first)
            .select("id", "_r.displayName", "_r.description"))


_ROLE_FIELDS = ("roleId", "roleName", "roleDescription", "assignmentType", "assignedThrough")


def _roles_by_user(roles: DataFrame) -> DataFrame:
    """Per user id: its role records ordered by membership pos (``_roles``)."""
    ordered = F.sort_array(F.collect_list(F.struct("pos", *_ROLE_FIELDS)))
    return roles.groupBy("user_id").agg(
        F.transform(ordered, lambda r: F.struct(*[r[c].alias(c) for c in _ROLE_FIELDS])).alias("_roles"))


def nest_user_roles(users_norm: DataFrame, roles: DataFrame) -> DataFrame:
    """Normalized users with ``assignedRoles``: ordered role records, empty when none."""
    per_user = _roles_by_user(roles)
    empty = F.array().cast(per_user.schema["_roles"].dataType)
    joined = users_norm.join(per_user, users_norm["id"] == per_user["user_id"], "left")
    return joined.select(*[users_norm[c] for c in users_norm.columns],
                         F.coalesce(F.col("_roles"), empty).alias("assignedRoles"))


def user_role_rows(users_norm: DataFrame, roles: DataFrame) -> DataFrame:
    """Long form: one row per role assignment of a directory user, with the user's fields."""
    u = users_norm.select(F.col("id").alias("user_id"), F.col("pos").alias("user_pos"),
                          F.col("displayName").alias("user_display_name"), "department")
    return roles.join(u, "user_id")


def explode_nested(nested: DataFrame) -> DataFrame:
    """Long form of a nested user table (one row per role record, with the role's position)."""
    return nested.select(F.col("id").alias("user_id"), F.col("pos").alias("user_pos"),
                         F.col("displayName").alias("user_display_name"), "department",
                         F.posexplode("assignedRoles").alias("role_pos", "_r")) \
        .select("user_id", "user_pos", "user_display_name", "department", "role_pos",
                *[F.col("_r")[c].alias(c) for c in _ROLE_FIELDS])


def account_activity(users_norm: DataFrame) -> DataFrame:
    """One row: total, active and inactive users (missing flag counts as inactive)."""
    return users_norm.agg(F.count(F.lit(1)).alias("total"),
                          F.count_if(F.col("accountEnabled")).alias("active")) \
        .withColumn("inactive", F.col("total") - F.col("active"))


def _has_department(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def department_counts(users_norm: DataFrame) -> DataFrame:
    """Users per exact department text, leaving out null and empty departments."""
    return (users_norm.filter(_has_department(F.col("department")))
            .groupBy("department").agg(F.count(F.lit(1)).alias("users")))


def role_distribution(long: DataFrame) -> DataFrame:
    """Assignments per role name (a role held twice by one user counts twice)."""
    return long.groupBy(F.col("roleName").alias("role_name")).agg(F.count(F.lit(1)).alias("assignments"))


def role_holders(long: DataFrame) -> DataFrame:
    """One row per (role name, holder): the long form of a role's holder list."""
    return long.select(F.col("roleName").alias("role_name"), "user_id", "user_pos").distinct()


def role_reports(long: DataFrame, with_names: bool = True) -> DataFrame:
    """Per role name: first description, holder counts and (optionally) holder names.

    The description is that of the first assignment in (user pos,
    membership pos) order.  ``holder_names`` lists each holder once in user
    pos order; a role held by most users puts most names in one row, so
    callers at large scale can pass ``with_names=False`` and use
    :func:`role_holders` instead.
    """
    holders = long.groupBy(F.col("roleName").alias("role_name"), "user_id", "user_pos", "user_display_name").agg(
        F.min(F.struct("pos", "roleDescription")).alias("_first"))
    aggs = [F.count(F.lit(1)).alias("holders"),
            F.min_by("_first.roleDescription", F.struct("user_pos", "_first.pos")).alias("description")]
    if with_names:
        names = F.sort_array(F.collect_list(F.struct("user_pos", "user_id", "user_display_name")))
        aggs.append(F.transform(names, lambda s: s["user_display_name"]).alias("holder_names"))
    out = holders.groupBy("role_name").agg(*aggs)
    cols = ["role_name", F.coalesce(F.col("description"), F.lit("")).alias("description"),
            "holders", F.col("holders").alias("direct"), F.lit(0).cast("bigint").alias("via_group")]
    if with_names:
        cols.append("holder_names")
    return out.select(*cols)


def role_reports_long(long: DataFrame) -> DataFrame:
    """One row per role name and holder, with the holder's rank in the order of the users' pos."""
    holders = long.select(F.col("roleName").alias("role_name"), "user_id", "user_pos",
                          F.col("user_display_name").alias("displayName")).distinct()
    ranked = running_total(holders, ["role_name"], [F.col("user_pos"), F.col("user_id")], F.lit(1), "before")
    return ranked.select("role_name", (F.col("before") + 1).alias("holder_rank"), "user_id", "displayName")


def review_role_catalogue(catalogue: DataFrame, roles: DataFrame) -> DataFrame:
    """The stored role catalogue against the roles held: one finding per role id found in either."""
    held = roles.groupBy(F.col("roleId").alias("_role")).agg(
        F.count_distinct("user_id").alias("_holders"), F.min("roleName").alias("_least"), F.max("roleName").alias("_greatest"))
    known = catalogue.where("id is not null").groupBy("id").agg(F.min("displayName").alias("catalogue_name"))
    same = F.col("_least").eqNullSafe(F.col("catalogue_name")) & F.col("_greatest").eqNullSafe(F.col("catalogue_name"))
    finding = (F.when(F.col("id").isNull(), "uncatalogued").when(F.col("_role").isNull(), "unused")
               .when(~same, "renamed").otherwise("ok"))
    return known.join(held, F.col("id") == F.col("_role"), "full").select(
        F.coalesce("id", "_role").alias("role_id"), "catalogue_name", F.coalesce("_holders", F.lit(0)).alias("holders"),
        finding.alias("finding"))


def role_department_counts(long: DataFrame) -> DataFrame:
    """Per role: department -> distinct holders there; an empty map when none has a department."""
    roles = long.select(F.col("roleName").alias("role_name")).distinct()
    per_dept = (long.filter(_has_department(F.col("department")))
                .select(F.col("roleName").alias("role_name"), "department", "user_id").distinct()
                .groupBy("role_name", "department").agg(F.count(F.lit(1)).alias("n")))
    maps = per_dept.groupBy("role_name").agg(
        F.map_from_entries(F.collect_list(F.struct("department", "n"))).alias("by_department"))
    empty = F.create_map().cast("map<string,bigint>")
    return roles.join(maps, "role_name", "left").select(
        "role_name", F.coalesce(F.col("by_department"), empty).alias("by_department"))


def user_role_list(nested: DataFrame) -> DataFrame:
    """Per user: role names joined by '; ' in membership order, and their count."""
    names = F.transform("assignedRoles", lambda r: r["roleName"])
    return nested.select("id", F.array_join(names, "; ").alias("assigned_roles"),
                         F.size("assignedRoles").cast("bigint").alias("role_count"))


def top_roles(distribution: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most assigned role names, ties by name (a top-k, so one small task)."""
    top = distribution.orderBy(F.desc("assignments"), F.asc("role_name")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("assignments"), "role_name")).cast("int").alias("rank"), "role_name", "assignments")


def ranked_breakdowns(reports: DataFrame, departments: DataFrame) -> DataFrame:
    """Roles by holders and departments by users, each ranked descending with name ties."""
    both = reports.select(F.lit("role").alias("kind"), F.col("role_name").alias("name"),
                          F.col("holders").alias("n")) \
        .unionByName(departments.select(F.lit("department").alias("kind"),
                                        F.col("department").alias("name"), F.col("users").alias("n")))
    ranked = running_total(both, ["kind"], [F.desc("n"), F.col("name")], F.lit(1), "before")
    return ranked.select("kind", (F.col("before") + 1).cast("int").alias("rank"), "name", "n")


def role_column_names(roles: DataFrame) -> DataFrame:
    """Matrix column name of each role name, and how many names share it."""
    names = roles.select(F.col("roleName").alias("role_name")).distinct() \
        .withColumn("column_name", role_column_name(F.col("role_name")))
    return names.withColumn("clashes", F.count(F.lit(1)).over(Window.partitionBy("column_name")))


def directory_summary(users_norm: DataFrame, long: DataFrame) -> DataFrame:
    """One row: user totals, distinct role names, and department and role count maps."""
    # one pass over the users gives both the totals and the departments
    per_department = users_norm.groupBy("department").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("accountEnabled")).alias("active"))
    named = F.when(_has_department(F.col("department")), F.struct("department", "users"))
    users = per_department.agg(F.coalesce(F.sum("users"), F.lit(0)).alias("total"), F.coalesce(F.sum("active"), F.lit(0)).alias("active"),
                               F.map_from_entries(F.collect_list(named)).alias("departments"))
    dist = role_distribution(long).agg(
        F.count(F.lit(1)).alias("unique_roles"),
        F.map_from_entries(F.collect_list(F.struct("role_name", "assignments"))).alias("role_distribution"))
    empty = F.create_map().cast("map<string,bigint>")
    return users.crossJoin(dist).select(
        F.col("total").alias("total_users"), F.col("active").alias("active_users"),
        (F.col("total") - F.col("active")).alias("inactive_users"), "unique_roles",
        F.coalesce("departments", empty).alias("departments"),
        F.coalesce("role_distribution", empty).alias("role_distribution"))


# ---------------------------------------------------------------- listed users with roles

def audit_listed_users(entries: DataFrame, users: DataFrame, memberships: DataFrame,
                       errors: DataFrame) -> DataFrame:
    """Each list entry with status, profile and role names, feeding matrix and missing list."""
    profile = ("userPrincipalName", "displayName", "department", "jobTitle", "accountEnabled")
    st = user_status(entries, users, errors, carry=profile)
    prof = st.select("pos", "entry", "status", "label", "_roles_failed",
                     F.col("user_id").alias("userId"),
                     F.coalesce("userPrincipalName", F.lit("")).alias("userPrincipalName"),
                     F.coalesce("displayName", F.lit("")).alias("displayName"),
                     "department", "jobTitle",
                     F.coalesce("accountEnabled", F.lit(False)).alias("accountEnabled"))
    held = keep_listed(memberships, ["user_id"], _listed_keys(entries, users, F.col("id").alias("_id")).select("_id"))
    per_user = _roles_by_user(normalize_roles(held)).select(
        F.col("user_id").alias("_uid"), F.transform("_roles", lambda r: r["roleName"]).alias("_names"))
    df = prof.join(per_user, (F.col("userId") == F.col("_uid")) & (spread("userId", "pos") == spread("_uid")), "left")
    exists = F.col("status") == EXISTS
    roles = F.when(exists, F.coalesce("_names", F.array().cast("array<string>"))) \
        .otherwise(F.array().cast("array<string>"))
    return df.select("pos", "entry", "status", "label",
                     *[F.when(exists, F.col(c)).alias(c) for c in
                       ("userId", "userPrincipalName", "displayName", "department", "jobTitle",
                        "accountEnabled")],
                     roles.alias("roles"), F.size(roles).cast("bigint").alias("role_count"),
                     F.when(exists, ~F.col("_roles_failed")).alias("roles_complete"))


def preview_users(listed: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` entries in list order (a top-k)."""
    return listed.orderBy("pos").limit(n).select(
        "pos", "entry", "label", F.when(F.col("status") == EXISTS, F.col("role_count")).alias("role_count"))


def distinct_roles(listed: DataFrame) -> DataFrame:
    """Distinct role names held by existing listed users, with distinct holders among them."""
    return (listed.filter(F.col("status") == EXISTS)
            .select("userId", F.explode("roles").alias("role_name"))
            .groupBy("role_name").agg(F.count_distinct("userId").alias("holders_listed")))


def matrix_columns(listed: DataFrame) -> DataFrame:
    """One row, ``_names``: the role columns of the matrix in code point order."""
    mapped = listed.filter(F.col("status") == EXISTS).select(F.explode(F.transform("roles", role_column_name)).alias("c"))
    names = mapped.agg(F.sort_array(F.collect_set("c")).alias("_names"))
    return names.select(F.when(F.size("_names") > 0, F.col("_names")).otherwise(F.array(F.lit(NO_ROLES_COLUMN))).alias("_names"))


def _matrix_fields(listed: DataFrame, columns: DataFrame, legacy_labels: bool = False) -> DataFrame:
    """Per entry: Usuario, Estatus, Total_Roles and the array of cells in column order.

    ``Usuario`` of an entry that does not exist is the listed text, or the
    fixed legacy text with ``legacy_labels``.
    """
    st = F.col("status")
    other_user = F.lit(LEGACY_UNKNOWN_USER) if legacy_labels else F.col("entry")
    mapped = F.array_distinct(F.transform("roles", role_column_name))
    # wrapped in an array, the entry's own columns are worked out once, not once per cell
    held = F.transform(F.array(mapped), lambda own: F.transform("_names", lambda c: F.when(
        st == EXISTS, F.when(F.array_contains(own, c), F.lit(HOLDS_MARK)).otherwise(F.lit(""))).otherwise(F.col("label"))))
    cells = F.get(held, F.lit(0))
    return listed.crossJoin(columns).select("pos", "_names", F.when(st == EXISTS, F.col("userPrincipalName"))
                         .otherwise(other_user).alias("Usuario"),
                         F.col("label").alias("Estatus"),
                         F.when(st == EXISTS, F.col("role_count")).otherwise(F.lit(0)).cast("bigint")
                         .alias("Total_Roles"),
                         cells.alias("_cells"))


def role_matrix(listed: DataFrame, columns: DataFrame, legacy_labels: bool = False) -> DataFrame:
    """Long form of the matrix: one row per (entry, role column)."""
    f = _matrix_fields(listed, columns, legacy_labels)
    return f.select("pos", "Usuario", "Estatus", "Total_Roles",
                    F.posexplode(F.arrays_zip(F.col("_names").alias("c"), F.col("_cells").alias("v"))).alias("_i", "_z")) \
        .select("pos", F.col("_z.c").alias("role_column"), (F.col("_i") + 1).cast("int").alias("col_index"),
                "Usuario", "Estatus", "Total_Roles", F.col("_z.v").alias("cell"))


def matrix_records(listed: DataFrame, columns: DataFrame, legacy_labels: bool = False) -> DataFrame:
    """Wide matrix rows as lists of text fields ``(pos, fields)``, header not included."""
    f = _matrix_fields(listed, columns, legacy_labels)
    fields = F.concat(F.array(F.col("Usuario"), F.col("Estatus"), F.col("Total_Roles").cast("string")),
                      F.col("_cells"))
    return f.select("pos", fields.alias("fields"))
