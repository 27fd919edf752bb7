"""Storage access audit jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ops.operators import audit as ops
from retail_ops.session import new_run_dir, work_root
from retail_ops.sinks.text import read_text_report, write_text_report
from retail_ops.sources.tables import read_table


def _obs(spark, base_dir):
    return read_table(spark, base_dir, "check_observations")


def _objects(spark, base_dir):
    return read_table(spark, base_dir, "bucket_objects")


def classify_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct observation as a typed check result with status and risk."""
    return ops.classify_checks(_obs(spark, base_dir))


def gate_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classified checks, dependent ones kept only in signed-in runs."""
    return ops.gated_checks(_obs(spark, base_dir)).select(*ops.KEY, "type", "status", "risk")


def audit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: counts, overall risk and whether storage was compromised."""
    return ops.audit_summary(ops.gated_checks(_obs(spark, base_dir)))


def permissions_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: types of the successful checks in run order."""
    return ops.permissions_found(ops.gated_checks(_obs(spark, base_dir)))


def audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested report row per run."""
    return ops.audit_report(ops.gated_checks(_obs(spark, base_dir)))


def account_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the exposed account from recorded account lookups."""
    return ops.account_profile(_obs(spark, base_dir))


def mask_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation attributes with secrets hidden and long content shortened."""
    return ops.masked_attributes(_obs(spark, base_dir))


def target_risk_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per storage target: runs, compromised runs and the latest run's risk."""
    return ops.target_risk_overview(audit_report(spark, base_dir))


def exposure_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each storage weakness stayed open, per target and check."""
    work_root(spark)  # checkpoints go to the shared folder
    return ops.exposure_windows(ops.gated_checks(_obs(spark, base_dir)))


def scan_object_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored listings unpacked into object rows, missing details as 'unknown'."""
    return ops.scan_object_listing(_objects(spark, base_dir))


def top_level_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level folder of each listed object."""
    return ops.object_folders(_objects(spark, base_dir))


def listing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing: objects and distinct top-level folders."""
    return ops.listing_summary(_objects(spark, base_dir))


def first_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten objects of each listing and the three-name sample."""
    return ops.first_objects(_objects(spark, base_dir))


def exposed_secret_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target: which kinds of secret successful checks exposed, in how many runs."""
    return ops.exposed_secret_kinds(ops.gated_checks(_obs(spark, base_dir)))


def exposed_listing_folders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target: folders seen in listings of compromised runs."""
    gated = ops.gated_checks(_obs(spark, base_dir))
    runs = ops.summary_columns(gated, ["run_id"], [F.min("target").alias("target")])
    return ops.exposed_listing_folders(_objects(spark, base_dir), runs)


def write_audit_json(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write each run's masked nested report as JSON and read back its key fields."""
    path = (run_dir or new_run_dir(spark, "audit_json")) + "/reports"
    report = ops.audit_report(ops.gated_checks(_obs(spark, base_dir)), with_attributes=True)
    report.write.mode("overwrite").option("encoding", "UTF-8").json(path)
    back = spark.read.schema(report.schema).json(path)
    return back.select("run_id", "overall_risk", "compromised",
                       F.size("results").cast("int").alias("results_count"))


def audit_text_lines(report: DataFrame) -> DataFrame:
    """Lines of the text report: a header per run, then one section per finding.

    ``report`` is :func:`ops.audit_report` with attributes.  Returns
    ``(run_id, line, text)``; attribute values are already masked.
    """
    header = F.array(
        F.concat(F.lit("AUDIT REPORT "), F.col("run_id")),
        F.concat(F.lit("Suite: "), F.col("suite"), F.lit("  Target: "), F.col("target")),
        F.concat(F.lit("Started: "), F.col("started_at").cast("string")),
        F.concat(F.lit("Checks: "), F.col("total_tests").cast("string"),
                 F.lit("  Findings: "), F.col("unauthorized_access").cast("string"),
                 F.lit("  Overall risk: "), F.col("overall_risk"),
                 F.lit("  Compromised: "), F.col("compromised").cast("string")))
    findings = F.filter("results", lambda r: r["status"] == ops.SUCCESS)

    def section(r):
        head = F.array(F.concat(F.lit("["), r["seq"].cast("string"), F.lit("] "), r["check_id"],
                                F.lit(" "), r["type"], F.lit(" - "), r["status"],
                                F.lit(" ("), r["risk"], F.lit(")")))
        attrs = F.transform(F.array_sort(F.map_entries(r["attributes"])),
                            lambda e: F.concat(F.lit("    "), e["key"], F.lit(": "),
                                               F.coalesce(e["value"], F.lit("null"))))
        rec = F.array(F.concat(F.lit("    Recommendation: "), F.coalesce(r["recommendation"], F.lit(""))))
        return F.concat(head, attrs, rec)

    body = F.flatten(F.transform(findings, section))
    lines = F.concat(header, F.coalesce(body, F.array().cast("array<string>")), F.array(F.lit("")))
    return report.select("run_id", F.posexplode(lines).alias("line", "text"))


def write_audit_text(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write the human-readable report of every run and return its numbered lines."""
    path = (run_dir or new_run_dir(spark, "audit_text")) + "/reports"
    report = ops.audit_report(ops.gated_checks(_obs(spark, base_dir)), with_attributes=True)
    write_text_report(audit_text_lines(report), path, order_by=("run_id", "line"))
    return read_text_report(spark, path)


def run_audit_reports(spark: SparkSession, base_dir: str, run_dir: str) -> int:
    """The audit job: gate and classify, then write masked JSON and text reports per run.

    Dependent checks of runs whose sign-in failed are dropped, secrets are
    masked inside the report rows (before any sink), and the report table
    is checkpointed once and written twice.  Returns the number of runs.
    """
    new_run_dir(spark, "audit_reports")  # makes sure the checkpoint folder is set
    report = ops.audit_report(ops.gated_checks(_obs(spark, base_dir)), with_attributes=True) \
        .checkpoint(eager=True)
    report.write.mode("overwrite").json(run_dir + "/json")
    write_text_report(audit_text_lines(report), run_dir + "/text", order_by=("run_id", "line"))
    return report.count()
