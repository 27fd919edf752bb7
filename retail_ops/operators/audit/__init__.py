"""Storage access audit: classify recorded checks, gate them on sign-in, roll them up per run.

An observation is what one check of one run saw: HTTP status, whether a
token came back, how many items the reply held, an error, attributes.  A
check that SUCCEEDS means that access was possible, so every SUCCESS is a
finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from retail_ops.operators.joins import spread
from retail_ops.operators.ranking import running_total
from retail_ops.functions.attributes import SECRET_KEYS, mask_attributes
from retail_ops.functions.text import top_level_folder

SUCCESS, FAILED, ERROR, SKIPPED = "SUCCESS", "FAILED", "ERROR", "SKIPPED"
CRITICAL, HIGH, MEDIUM, LOW = "CRITICAL", "HIGH", "MEDIUM", "LOW"

# Check id -> (type, risk on success, risk on failure).
CHECKS = {
    "FSA-001": ("AUTHENTICATION_TEST", CRITICAL, CRITICAL),
    "FSA-002": ("METADATA_ACCESS_TEST", MEDIUM, MEDIUM),
    "FSA-003": ("READ_PERMISSION_TEST", CRITICAL, CRITICAL),
    "FSA-004": ("WRITE_PERMISSION_TEST", HIGH, MEDIUM),
    "FSA-005": ("LIST_PERMISSION_TEST", HIGH, LOW),
    "VULN-001": ("HARDCODED_CREDENTIALS", CRITICAL, CRITICAL),
    "VULN-002": ("FIREBASE_TOKEN_EXPOSURE", CRITICAL, CRITICAL),
    "VULN-003": ("UNAUTHORIZED_BUCKET_ACCESS", HIGH, HIGH),
    "VULN-004": ("BUCKET_ENUMERATION", HIGH, HIGH),
}
# Checks that need a sign-in token first.
DEPENDENT_CHECKS = ("FSA-002", "FSA-003", "FSA-004", "FSA-005", "VULN-003", "VULN-004")
# Sign-in check of each suite; dependent checks count only when it succeeded.
SIGN_IN_CHECK = {"FSA": "FSA-001", "VULN": "VULN-002"}
# Checks kept in every run, signed in or not.
ALWAYS_KEPT = ("FSA-001", "VULN-001", "VULN-002")

# Recommendation per finding type (wording is ours).
RECOMMENDATIONS = {
    "AUTHENTICATION_TEST": "Rotate the exposed credentials and disable password sign-in for service accounts.",
    "METADATA_ACCESS_TEST": "Restrict account lookup to administrators.",
    "READ_PERMISSION_TEST": "Deny public reads in the storage security rules.",
    "WRITE_PERMISSION_TEST": "Deny writes to unauthenticated and non-owner users.",
    "LIST_PERMISSION_TEST": "Disable object listing for clients.",
    "HARDCODED_CREDENTIALS": "Remove credentials from configuration files and use a secret store.",
    "FIREBASE_TOKEN_EXPOSURE": "Revoke issued tokens and restrict the sign-in API key.",
    "UNAUTHORIZED_BUCKET_ACCESS": "Require authentication for bucket access.",
    "BUCKET_ENUMERATION": "Disable bucket enumeration for clients.",
}
GENERAL_RECOMMENDATIONS = (
    "Review storage security rules after every deployment.",
    "Keep credentials out of source code and configuration files.",
    "Monitor storage access logs for unknown clients.",
)

KEY = ("run_id", "seq", "check_id")


def _lit_map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def distinct_observations(obs: DataFrame) -> DataFrame:
    """Observations identical in every column count once.

    Maps cannot be compared in Spark, so ``attributes`` takes part through
    its entries sorted by key.  Rows that share run, seq and check but
    differ elsewhere are both kept.
    """
    if "attributes" not in obs.columns:
        return obs.dropDuplicates()
    entries = F.array_sort(F.map_entries(F.col("attributes")))
    others = [c for c in obs.columns if c != "attributes"]
    return obs.withColumn("_attr_entries", entries) \
        .dropDuplicates(others + ["_attr_entries"]).drop("_attr_entries")


def _is_2xx(c: Column) -> Column:
    return F.coalesce((c >= 200) & (c <= 299), F.lit(False))


def classify(obs: DataFrame) -> DataFrame:
    """Add ``type``, ``status`` and ``risk`` to each observation."""
    cid = F.col("check_id")
    ok = _is_2xx(F.col("http_status"))
    token = F.coalesce(F.col("has_token"), F.lit(False))
    n = F.col("payload_count")
    fb = F.col("fallback_status")
    ctype = _lit_map({k: v[0] for k, v in CHECKS.items()})[cid]
    win_risk = _lit_map({k: v[1] for k, v in CHECKS.items()})[cid]
    lose_risk = _lit_map({k: v[2] for k, v in CHECKS.items()})[cid]
    success = (F.when(cid.isin("FSA-001", "VULN-002"), ok & token)
               .when(cid == "FSA-002", F.when(ok & (n == 0), F.lit(None)).otherwise(ok & F.coalesce(n > 0, F.lit(False))))
               .when(cid == "FSA-003", ok | _is_2xx(fb) | F.coalesce(fb == 404, F.lit(False)))
               .when(cid.isin("FSA-004", "FSA-005", "VULN-003"), ok)
               .when(cid == "VULN-001", F.coalesce(n == 2, F.lit(False)))
               .when(cid == "VULN-004", ok & n.isNotNull())
               .otherwise(F.lit(False)))
    read_via_404 = (cid == "FSA-003") & ~ok & ~_is_2xx(fb) & F.coalesce(fb == 404, F.lit(False))
    skipped = cid.isin(*DEPENDENT_CHECKS) & ~token
    errored = F.col("error").isNotNull()
    status = (F.when(errored, F.lit(ERROR)).when(skipped, F.lit(SKIPPED))
              .when(success.isNull(), F.lit(None).cast("string"))
              .when(success, F.lit(SUCCESS)).otherwise(F.lit(FAILED)))
    risk = (F.when(errored, F.lit(None).cast("string")).when(skipped, win_risk)
            .when(read_via_404, F.lit(MEDIUM))
            .when(success.isNull(), win_risk)
            .when(success, win_risk).otherwise(lose_risk))
    return obs.select("*", F.when(errored, F.lit(None).cast("string")).otherwise(ctype).alias("type"),
                      status.alias("status"), risk.alias("risk"))


def classify_checks(obs: DataFrame) -> DataFrame:
    """Distinct observations as typed check results: type, status and risk."""
    return classify(distinct_observations(obs)).select(*KEY, "type", "status", "risk")


def _sign_in(suite: Column, cid: Column) -> Column:
    return F.coalesce(_lit_map(SIGN_IN_CHECK)[suite] == cid, F.lit(False))


def gate(classified: DataFrame) -> DataFrame:
    """Keep dependent checks only in runs whose sign-in check succeeded.

    The signed-in runs are found by an aggregate (partial before the
    shuffle, one row per run) and attached with a left join, which adaptive
    execution can split when one run holds a large share of the rows.
    """
    sign_in_ok = _sign_in(F.col("suite"), F.col("check_id")) & (F.col("status") == SUCCESS)
    signed = (classified.filter(sign_in_ok).groupBy(F.col("run_id").alias("_run"))
              .agg(F.lit(True).alias("_signed_in")))
    joined = classified.join(signed, (F.col("run_id") == F.col("_run")) & (spread("run_id") == spread("_run")), "left")
    keep = F.col("check_id").isin(*ALWAYS_KEPT) | F.coalesce(F.col("_signed_in"), F.lit(False))
    return joined.filter(keep).select(*classified.columns)


def gated_checks(obs: DataFrame) -> DataFrame:
    """Distinct, classified observations with dependent checks gated on sign-in."""
    return gate(classify(distinct_observations(obs)))


def summary_columns(results: DataFrame, group: list[str], extra: list[Column] = ()) -> DataFrame:
    """Per-run counts, overall risk and compromise flags."""
    st, rk = F.col("status"), F.col("risk")

    def overall(crit: Column, high: Column) -> Column:
        return F.when(crit > 0, F.lit(CRITICAL)).when(high > 0, F.lit(HIGH)).otherwise(F.lit(MEDIUM))

    agg = results.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total_tests"), F.count_if(st == SUCCESS).alias("unauthorized_access"),
        F.count_if(rk == CRITICAL).alias("critical"), F.count_if(rk == HIGH).alias("high"),
        F.count_if(rk == MEDIUM).alias("medium"), F.count_if(rk == LOW).alias("low"),
        F.count_if((st == SUCCESS) & (rk == CRITICAL)).alias("_ok_critical"),
        F.count_if((st == SUCCESS) & (rk == HIGH)).alias("_ok_high"), *extra)
    keep = [c for c in agg.columns if c not in ("_ok_critical", "_ok_high")]
    return agg.select(*keep, overall(F.col("critical"), F.col("high")).alias("overall_risk"),
                      (F.col("unauthorized_access") > 0).alias("compromised"),
                      overall(F.col("_ok_critical"), F.col("_ok_high")).alias("confirmed_risk"))


def audit_summary(gated: DataFrame) -> DataFrame:
    """Per run: check count, successes, risk counts, overall and confirmed risk."""
    return summary_columns(gated, ["run_id"]).select(
        "run_id", "total_tests", "unauthorized_access", "critical", "high", "medium", "low",
        "overall_risk", "compromised", "confirmed_risk")


def permissions_found(gated: DataFrame) -> DataFrame:
    """Per run: types of the successful checks in (seq, check id) order, repeats kept."""
    found = F.sort_array(F.collect_list(F.when(F.col("status") == SUCCESS,
                                               F.struct("seq", "check_id", "type"))))
    return gated.groupBy("run_id").agg(F.transform(found, lambda s: s["type"]).alias("permissions"))


_RESULT = ("seq", "check_id", "type", "status", "risk")


def _in_order(a: Column, b: Column) -> Column:
    """Comparator ordering results by seq, check id and then their other fields, nulls first
    (attributes are maps, so the structs themselves cannot be compared)."""
    order = F.lit(0)
    for field in reversed(_RESULT):
        x, y = a[field], b[field]
        order = (F.when(x.eqNullSafe(y), order).when(x.isNull() | (x < y), F.lit(-1)).otherwise(F.lit(1)))
    return order


def audit_report(gated: DataFrame, with_attributes: bool = False) -> DataFrame:
    """One nested row per run: header, summary and ordered results.

    With ``with_attributes`` each result also carries its masked
    attributes and a recommendation; secrets never leave this function
    unmasked.
    """
    fields = [F.col(c) for c in _RESULT]
    if with_attributes:
        fields += [mask_attributes(F.col("attributes")).alias("attributes"),
                   F.when(F.col("status") == SUCCESS, _lit_map(RECOMMENDATIONS)[F.col("type")])
                   .alias("recommendation")]
    results = F.array_sort(F.collect_list(F.struct(*fields)), _in_order)
    extra = [F.min("suite").alias("suite"), F.min("target").alias("target"),
             F.min("observed_at").alias("started_at"), results.alias("results")]
    s = summary_columns(gated, ["run_id"], extra)
    cols = ["run_id", "suite", "target", "started_at", "total_tests", "unauthorized_access",
            "critical", "high", "overall_risk", "compromised", "results"]
    if with_attributes:
        cols += ["medium", "low", "confirmed_risk",
                 F.array(*[F.lit(t) for t in GENERAL_RECOMMENDATIONS]).alias("general_recommendations")]
    return s.select(*cols)


# A bare number in a JSON text, and everything since the last one: other tokens and whole strings.
_BARE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def account_profile(obs: DataFrame) -> DataFrame:
    """First user of the account export stored under attribute ``response`` of FSA-002 checks."""
    fields = ("localId", "email", "emailVerified", "passwordUpdatedAt", "validSince", "disabled",
              "lastLoginAt", "createdAt")
    schema = ("users array<struct<" + ", ".join(f"{f}: string" for f in fields)
              + ">>, _corrupt_record string")
    # quoted, numbers keep the text they are stored with
    stored = F.regexp_replace(F.col("attributes")["response"], _BARE_NUMBER, '$1"$2"')
    doc = F.from_json(stored, schema, {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"})
    d = distinct_observations(obs).filter(F.col("check_id") == "FSA-002") \
        .select("run_id", "seq", doc.alias("_d"))
    ok = F.col("_d").isNotNull() & F.col("_d._corrupt_record").isNull() \
        & (F.coalesce(F.size("_d.users"), F.lit(0)) > 0)
    u = F.get(F.col("_d.users"), 0)

    def boolean(c: Column) -> Column:
        return F.when(F.lower(c) == "true", F.lit(True)).when(F.lower(c) == "false", F.lit(False))

    return d.filter(ok).select("run_id", "seq", *[
        (boolean(u[f]) if f in ("emailVerified", "disabled") else u[f]).alias(f) for f in fields])


def masked_attributes(obs: DataFrame) -> DataFrame:
    """Distinct observations with secret attributes hidden and long content shortened."""
    return distinct_observations(obs).select(*KEY, mask_attributes(F.col("attributes")).alias("attributes"))


def target_risk_overview(report: DataFrame) -> DataFrame:
    """Per storage target: runs, compromised runs, the latest run and its overall risk."""
    latest = F.max_by(F.struct("run_id", "overall_risk"), F.struct("started_at", "run_id"))
    return report.groupBy("target").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("compromised").alias("compromised_runs"),
        latest.alias("_l"), F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen")) \
        .select("target", "runs", "compromised_runs", F.col("_l.run_id").alias("latest_run"),
                F.col("_l.overall_risk").alias("latest_risk"), "first_seen", "last_seen")


def exposure_windows(gated: DataFrame) -> DataFrame:
    """Per target and check: the periods in which access kept succeeding, across runs.

    A window is a longest series of successes without a failure between them.  Each
    result is numbered by the failures before it; a series and the failure that ends
    it share that number.  ``closed_at`` is null while the weakness is still open.
    """
    series = ("target", "check_id")
    results = gated.where(F.col("status").isin(SUCCESS, FAILED)).select(*series, "observed_at", "run_id", "seq", "status")
    order = [F.col("observed_at"), F.col("run_id"), F.col("seq"), F.desc("status")]  # a success before a failure
    ok, failed = F.col("status") == SUCCESS, F.col("status") == FAILED
    windows = running_total(results, series, order, failed.cast("int"), "failures").groupBy(*series, "failures").agg(
        F.min(F.when(ok, F.col("observed_at"))).alias("opened_at"), F.max(F.when(ok, F.col("observed_at"))).alias("last_seen_at"),
        F.max(F.when(failed, F.col("observed_at"))).alias("closed_at"), F.count_if(ok).alias("successes")).where("successes > 0")
    return running_total(windows, series, [F.col("failures")], F.lit(1), "earlier").select(
        *series, (F.col("earlier") + 1).alias("window_no"), "opened_at", "last_seen_at", "closed_at", "successes")


# ---------------------------------------------------------------- object listings

UNKNOWN = "unknown"
DETAILS = ("size", "contentType", "updated", "generation")


def scan_object_listing(objects: DataFrame) -> DataFrame:
    """Listed objects with missing details shown as ``unknown``."""
    return objects.select("listing_id", "pos", "name",
                          *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in DETAILS])


def object_folders(objects: DataFrame) -> DataFrame:
    """Each listed object with its top-level folder."""
    return objects.select("pos", "name", top_level_folder(F.col("name")).alias("folder"))


def listing_summary(objects: DataFrame) -> DataFrame:
    """Objects per listing and its distinct top-level folders."""
    f = objects.select("listing_id", top_level_folder(F.col("name")).alias("folder"))
    return f.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("objects"), F.array_sort(F.collect_set("folder")).alias("folders")
    ).withColumn("folder_count", F.size("folders").cast("int"))


def first_objects(objects: DataFrame, n: int = 10, sample: int = 3) -> DataFrame:
    """The ``n`` first objects of each listing; the first ``sample`` form the name sample.

    A per-listing top-k: Spark limits each listing to ``n`` rows before the
    shuffle as well as after it, so a huge listing costs no more than a
    small one.
    """
    rank = F.row_number().over(Window.partitionBy("listing_id").orderBy("pos"))
    df = scan_object_listing(objects).withColumn("rank", rank).filter(F.col("rank") <= n)
    return df.select("listing_id", F.col("rank").cast("int"), "pos", "name", "size", "contentType",
                     (F.col("rank") <= sample).alias("in_sample"))


def listing_run(listing_id: Column) -> Column:
    """Run id of a listing named ``<run id>/<check id>``."""
    return F.regexp_extract(listing_id, r"^(.*)/[^/]*$", 1)


def exposed_listing_folders(objects: DataFrame, summary_with_target: DataFrame) -> DataFrame:
    """Per target and top-level folder: objects and listings seen in compromised runs."""
    runs = summary_with_target.filter("compromised").select(F.col("run_id").alias("_run"), "target", spread("run_id").alias("_spread"))
    obj = objects.select("listing_id", listing_run(F.col("listing_id")).alias("_run"),
                         top_level_folder(F.col("name")).alias("folder")).withColumn("_spread", spread("_run"))
    return obj.join(runs, ["_run", "_spread"]).groupBy("target", "folder").agg(
        F.count(F.lit(1)).alias("objects"), F.count_distinct("listing_id").alias("listings"))


def exposed_secret_kinds(gated: DataFrame) -> DataFrame:
    """Per storage target and secret kind: runs in which a successful check exposed it.

    A secret kind is an attribute key among :data:`SECRET_KEYS` present on
    a SUCCESS check.  Only key names and counts are returned, never values.
    """
    found = gated.filter(F.col("status") == SUCCESS).select(
        "target", "run_id", F.explode(F.map_keys("attributes")).alias("secret"))
    return (found.filter(F.col("secret").isin(*SECRET_KEYS))
            .groupBy("target", "secret").agg(F.count_distinct("run_id").alias("runs")))
