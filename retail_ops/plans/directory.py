"""Directory audit jobs over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ops.operators import directory as ops
from retail_ops.operators.directory import scans
from retail_ops.session import new_run_dir, work_root
from retail_ops.sinks.csv import (read_csv_records, read_csv_report, write_csv_records,
                                  write_csv_report)
from retail_ops.sinks.text import empty_lines, read_text_report, write_lines_or_nothing
from retail_ops.sources.tables import read_table
from retail_ops.sources.text import number_lines


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _entries(spark, base_dir):
    return ops.read_user_ids(_t(spark, base_dir, "user_requests"))


def _listed(spark, base_dir):
    """The listed users with their roles, worked out once for several uses."""
    work_root(spark)  # checkpoints go to the shared folder
    return audit_listed_users(spark, base_dir).checkpoint()


def _nested(spark, base_dir):
    """Users with their roles, worked out once for several uses."""
    work_root(spark)  # checkpoints go to the shared folder
    return ops.nest_user_roles(_users_norm(spark, base_dir), _roles(spark, base_dir)).checkpoint()


def _status(spark, base_dir):
    return ops.user_status(_entries(spark, base_dir), _t(spark, base_dir, "directory_users"),
                           _t(spark, base_dir, "directory_errors"))


def _users_norm(spark, base_dir):
    return ops.normalize_users(_t(spark, base_dir, "directory_users"))


def _roles(spark, base_dir):
    return ops.normalize_roles(_t(spark, base_dir, "role_memberships"))


def _long(spark, base_dir):
    return ops.user_role_rows(_users_norm(spark, base_dir), _roles(spark, base_dir))


# ---------------------------------------------------------------- listed users

def read_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned user list: trimmed, blanks and '#' lines dropped, order and repeats kept."""
    return _entries(spark, base_dir)


def lookup_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each list entry resolved to a directory user by object id or principal name."""
    return ops.lookup_users(_entries(spark, base_dir), _t(spark, base_dir, "directory_users"))


def user_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exists / not found / error status of each list entry, with its label."""
    return _status(spark, base_dir).select("pos", "entry", "status", "label")


def user_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many list entries exist, are not found, or could not be checked."""
    return ops.user_status_counts(_status(spark, base_dir))


def missing_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """List entries that do not exist in the directory (lookup errors left out)."""
    return ops.missing_users(_status(spark, base_dir))


def audit_listed_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each list entry with status, profile and directory roles."""
    return ops.audit_listed_users(_entries(spark, base_dir), _t(spark, base_dir, "directory_users"),
                                  _t(spark, base_dir, "role_memberships"),
                                  _t(spark, base_dir, "directory_errors"))


def preview_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten list entries with label and role count; only these are looked up."""
    first = _entries(spark, base_dir).orderBy("pos").limit(10)
    return ops.preview_users(ops.audit_listed_users(first, _t(spark, base_dir, "directory_users"),
                                                    _t(spark, base_dir, "role_memberships"), _t(spark, base_dir, "directory_errors")))


def distinct_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct role names held by listed users that exist."""
    return ops.distinct_roles(audit_listed_users(spark, base_dir))


def role_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-by-role matrix of the list in long form (one row per entry and role column)."""
    listed = _listed(spark, base_dir)
    return ops.role_matrix(listed, ops.matrix_columns(listed))


def write_role_matrix_csv(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                          legacy_labels: bool = False) -> DataFrame:
    """Write the wide matrix as CSV (columns found in a first pass) and return its records."""
    path = (run_dir or new_run_dir(spark, "role_matrix")) + "/matrix"
    listed = _listed(spark, base_dir)
    columns = ops.matrix_columns(listed)
    header = [*ops.MATRIX_FIXED, *columns.first()["_names"]]
    write_csv_records(spark, header, ops.matrix_records(listed, columns, legacy_labels), path)
    return read_csv_records(spark, path, len(header))


def write_missing_users(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                        legacy_labels: bool = False) -> DataFrame:
    """Write not-found entries one per line in list order; no file when there are none."""
    path = (run_dir or new_run_dir(spark, "missing_users")) + "/missing"
    missing = ops.missing_user_lines(_status(spark, base_dir), legacy_labels)
    if not write_lines_or_nothing(missing, path, ("pos",)):
        return empty_lines(spark)
    return read_text_report(spark, path)


# ---------------------------------------------------------------- whole directory

def scan_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every directory user row, unchanged, in scan order."""
    return _t(spark, base_dir, "directory_users").select(
        "pos", "id", "userPrincipalName", "displayName", "department", "jobTitle", "accountEnabled", "mail")


def scan_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role catalogue: id, name and description of each directory role."""
    return ops.scan_roles(_t(spark, base_dir, "role_memberships"))


def scan_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directory-role memberships, leaving out groups and other member types."""
    return ops.scan_memberships(_t(spark, base_dir, "role_memberships"))


def normalize_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per directory user id with defaults applied."""
    return _users_norm(spark, base_dir)


def normalize_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role assignments as five-field records."""
    return _roles(spark, base_dir)


def nest_user_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each directory user with its ordered role records."""
    return ops.nest_user_roles(_users_norm(spark, base_dir), _roles(spark, base_dir)) \
        .select("id", "assignedRoles")


def role_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matrix column name of each role name, and how many names share it."""
    return ops.role_column_names(_roles(spark, base_dir))


def account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, active and inactive directory users."""
    return ops.account_activity(_users_norm(spark, base_dir))


def department_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per department (missing and empty departments left out)."""
    return ops.department_counts(_users_norm(spark, base_dir))


def role_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignments per role name across all directory users."""
    return ops.role_distribution(_long(spark, base_dir))


def role_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role: description, holders and holder names in user order."""
    return ops.role_reports(_long(spark, base_dir))


def role_reports_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role: its holders in user order, one row each with their rank."""
    work_root(spark)  # checkpoints go to the shared folder
    return ops.role_reports_long(_long(spark, base_dir))


def review_role_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roles that are unused, missing from the stored catalogue or held under another name."""
    return ops.review_role_catalogue(_t(spark, base_dir, "role_catalogue"), _roles(spark, base_dir))


def load_directory_scans(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every user of every stored scan with ordered roles; unusable replies are written to ``unusable`` under ``run_dir``."""
    read = scans.read_replies(_t(spark, base_dir, "directory_replies"))
    scans.unusable_replies(read).write.mode("overwrite").parquet((run_dir or new_run_dir(spark, "directory_scans")) + "/unusable")
    return scans.directory_scans(read)


def directory_role_changes(spark: SparkSession, base_dir: str, earlier: dt.date | None = None,
                           later: dt.date | None = None) -> DataFrame:
    """Roles that users gained or lost between two scans; by default the two latest."""
    replies = _t(spark, base_dir, "directory_replies")
    if earlier is None or later is None:
        latest = [r[0] for r in replies.select("scan_date").distinct().orderBy(F.desc_nulls_last("scan_date")).limit(2).collect()]
        # with a single scan, both dates are the same and nothing has changed
        earlier, later = earlier or min(latest, default=dt.date.min), later or max(latest, default=dt.date.min)
    return scans.role_changes(scans.directory_scans(scans.read_replies(
        replies.where(F.col("scan_date").isin(earlier, later)))), earlier, later)


def role_department_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role: holders in each department."""
    return ops.role_department_counts(_long(spark, base_dir))


def user_role_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's role names joined with '; ' in assignment order, and their count."""
    return ops.user_role_list(ops.nest_user_roles(_users_norm(spark, base_dir), _roles(spark, base_dir)))


def role_holders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per role name and holder."""
    return ops.role_holders(_long(spark, base_dir))


def top_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most assigned role names."""
    return ops.top_roles(ops.role_distribution(_long(spark, base_dir)))


def ranked_breakdowns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roles ranked by holders and departments ranked by users."""
    work_root(spark)  # checkpoints go to the shared folder
    return ops.ranked_breakdowns(ops.role_reports(_long(spark, base_dir), with_names=False),
                                 ops.department_counts(_users_norm(spark, base_dir)))


USER_ROLES_HEADER = ("User ID", "Display Name", "User Principal Name", "Department", "Job Title",
                     "Account Enabled", "Assigned Roles", "Role Count")


def user_roles_report(nested: DataFrame) -> DataFrame:
    """Rows of the user roles CSV, one per directory user, with ``pos`` for ordering."""
    names = F.transform("assignedRoles", lambda r: r["roleName"])
    vals = [F.col("id"), F.col("displayName"), F.col("userPrincipalName"), F.col("department"),
            F.col("jobTitle"), F.col("accountEnabled").cast("string"), F.array_join(names, "; "),
            F.size("assignedRoles").cast("string")]
    return nested.select("pos", *[v.alias(h) for v, h in zip(vals, USER_ROLES_HEADER)])


def write_user_roles_csv(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write one CSV row per directory user with joined role names, and read it back."""
    path = (run_dir or new_run_dir(spark, "user_roles")) + "/user_roles"
    nested = ops.nest_user_roles(_users_norm(spark, base_dir), _roles(spark, base_dir))
    write_csv_report(user_roles_report(nested), path, order_by=("pos",))
    return read_csv_report(spark, path, list(USER_ROLES_HEADER))


def analyze_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-directory analysis: one row of totals, department and role statistics.

    Every statistic comes from the nested user-with-roles table.
    """
    return _directory_summary(_nested(spark, base_dir))


def _directory_summary(nested: DataFrame) -> DataFrame:
    users = nested.select("pos", "id", "displayName", "department", "accountEnabled")
    long = ops.explode_nested(nested).withColumnRenamed("role_pos", "pos")
    return ops.directory_summary(users, long)


def run_directory_analysis(spark: SparkSession, base_dir: str, run_dir: str) -> dict:
    """The whole-directory job: user roles CSV, role reports and the summary under ``run_dir``.

    Every user is read (no page cap).  The nested user-with-roles table is
    built once and checkpointed to the shared checkpoint folder; the CSV,
    the role reports and the summary are all computed from it.
    """
    nested = _nested(spark, base_dir)
    write_csv_report(user_roles_report(nested), run_dir + "/user_roles", order_by=("pos",))
    long = ops.explode_nested(nested).withColumnRenamed("role_pos", "pos")
    ops.role_reports(long).write.mode("overwrite").parquet(run_dir + "/role_reports")
    summary = _directory_summary(nested)
    summary.write.mode("overwrite").json(run_dir + "/summary")
    return summary.first().asDict()


def user_requests_from_file(spark: SparkSession, path: str) -> DataFrame:
    """A user list stored as a text file: one raw line per entry, ``pos`` = line number.

    A missing file fails the job; the list is never created or changed.
    """
    return number_lines(spark, path).select(F.col("line_no").alias("pos"), F.col("text").alias("user_ref"))


def run_user_audit(spark: SparkSession, base_dir: str, run_dir: str,
                   requests: DataFrame | None = None, legacy_labels: bool = False) -> dict:
    """The listed-user audit: role matrix CSV, missing-user list and status counts.

    The listed users are resolved once and checkpointed to the shared
    checkpoint folder; the role columns are found in a first pass over
    that table, then the matrix, the missing list and the counts are
    written from it.  A failed role listing keeps the user, flagged
    incomplete.  Returns the status counts and whether a missing list was
    written.
    """
    new_run_dir(spark, "user_audit")  # makes sure the checkpoint folder is set
    entries = ops.read_user_ids(requests if requests is not None else _t(spark, base_dir, "user_requests"))
    listed = ops.audit_listed_users(entries, _t(spark, base_dir, "directory_users"),
                                    _t(spark, base_dir, "role_memberships"),
                                    _t(spark, base_dir, "directory_errors")).checkpoint(eager=True)
    columns = ops.matrix_columns(listed)
    names = columns.first()["_names"]
    write_csv_records(spark, [*ops.MATRIX_FIXED, *names],
                      ops.matrix_records(listed, columns, legacy_labels), run_dir + "/matrix")
    missing = ops.missing_user_lines(listed, legacy_labels)
    wrote_missing = write_lines_or_nothing(missing, run_dir + "/missing", ("pos",))
    counts = ops.user_status_counts(listed)
    counts.write.mode("overwrite").json(run_dir + "/status_counts")
    return {"counts": counts.first().asDict(), "missing_file": wrote_missing, "columns": len(names)}
