"""Order reconciliation: requested order ids joined with stored order and payment replies.

The per-line pipeline is

    request lines --(tenant name)--> tenant settings
                  --(tenant, id)--> current order reply  (parsed)
                  --(company code, id)--> current payment reply (parsed, only when looked up)

and every requested line yields exactly one row, failures included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_ops.functions.dates import reformat_wall_clock, to_local_time
from retail_ops.functions.text import trim_control
from retail_ops.operators.joins import keep_listed, spread
from retail_ops.sources.replies import (PAYMENT_FIELDS, latest_reply, order_documents,
                                        payment_documents)

# Payment systems settled outside the gateway: no payment lookup is made.
# Compared ignoring letter case only (accents and spaces matter).
SKIP_PAYMENT_SYSTEMS = ("SafetyPay", "Lotérica")

# Error message prefixes of the three failure cases.
ORDER_ERROR = "Error VTEX API: "
UNEXPECTED_ERROR = "Error inesperado: "
PAYMENT_ERROR = "Error Payment API: "

# Report columns in output order.
REPORT_COLUMNS = (
    "hostname", "orderId", "creationDate", "CancellationDate", "cancellationRequestDate",
    "vtexPaymentId", "paymentSystem", "paymentSystemName", "orderStatus",
    "orderStatusDescription", "orderIsCompleted", "paymentDate", "paymentStatus",
    "paymentMethod", "cardIssuer", "cardBrand", "purchaseType", "trxType", "trxStatus",
    "trxResponse", "message", "success", "errorMessage")


def read_order_ids(requests: DataFrame) -> DataFrame:
    """Kept request lines: id trimmed of characters up to U+0020, blanks dropped.

    Lines starting with '#' are ids like any other; repeats keep their own pos.
    """
    return (requests.select("pos", "tenant", trim_control(F.col("order_id")).alias("order_id"))
            .filter(F.length("order_id") > 0))


def resolve_tenant(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Attach the payment company code by lower-cased tenant name; unknown tenants fail the job.

    ``tenants`` is a settings table (one row per tenant), so the join cannot
    multiply rows.  The check is a filter, so it runs whichever columns are used.
    """
    t = tenants.select(F.col("tenant").alias("_t"), "company_code")
    joined = (requests.withColumn("tenant_key", F.lower("tenant"))
              .join(t, F.col("tenant_key") == F.col("_t"), "left"))
    unknown = F.raise_error(F.concat(F.lit("unknown tenant: "), F.coalesce("tenant", F.lit("null"))))
    return joined.filter(F.when(F.col("_t").isNull(), unknown.cast("boolean")).otherwise(F.lit(True))).select(
        *[c for c in requests.columns if c != "tenant"], "tenant_key", "company_code")


def current_orders(order_responses: DataFrame) -> DataFrame:
    """Parsed current order reply per (tenant, order_id)."""
    return order_documents(latest_reply(order_responses, ["tenant", "order_id"]))


def current_payments(payment_responses: DataFrame) -> DataFrame:
    """Parsed current payment reply per (company_code, order_id)."""
    return payment_documents(latest_reply(payment_responses, ["company_code", "order_id"]))


def skips_payment_lookup(payment_system_name: Column) -> Column:
    """True when the payment system needs no gateway lookup; null names are looked up."""
    names = [s.lower() for s in SKIP_PAYMENT_SYSTEMS]
    return F.coalesce(F.lower(payment_system_name).isin(*names), F.lit(False))


def order_lines(requests: DataFrame, tenants: DataFrame, order_responses: DataFrame) -> DataFrame:
    """Kept request lines with their tenant, company code and current order document.

    Adds ``fetched`` (a reply is stored) and ``looked_up`` (the payment
    gateway would be asked for this order).
    """
    kept = read_order_ids(requests)
    lines = resolve_tenant(kept, tenants)
    wanted = kept.select(F.lower("tenant").alias("tenant"), "order_id")
    # first only the listed replies, then the current one of each order: few bodies are left to shuffle
    docs = current_orders(keep_listed(order_responses, ["tenant", "order_id"], wanted))
    doc_cols = [c for c in docs.columns if c not in ("tenant", "order_id", "usable")]
    docs = docs.select(F.col("tenant").alias("_tenant"), F.col("order_id").alias("_order_id"),
                       "usable", *doc_cols)
    joined = lines.join(docs, (F.col("tenant_key") == F.col("_tenant"))
                        & (F.col("order_id") == F.col("_order_id"))
                        & (spread("order_id") == spread("_order_id")), "left")
    usable = F.coalesce(F.col("usable"), F.lit(False))
    looked_up = usable & ~F.col("null_element") & ~skips_payment_lookup(F.col("paymentSystemName"))
    return joined.select(*lines.columns, *doc_cols,
                         F.col("http_status").isNotNull().alias("fetched"),
                         usable.alias("usable"),
                         F.coalesce(looked_up, F.lit(False)).alias("looked_up"))


def with_payments(lines: DataFrame, payment_responses: DataFrame) -> DataFrame:
    """Attach the current payment reply to lines that are looked up.

    The gate is part of the join condition, so lines that are not looked up
    never pick up a stored payment.
    """
    pays = current_payments(payment_responses)
    pays = pays.select(F.col("company_code").alias("_cc"), F.col("order_id").alias("_oid"),
                       F.col("http_status").alias("payment_http_status"),
                       F.col("usable").alias("_payment_usable"),
                       *[F.col(n).alias(f"p_{n}") for n in PAYMENT_FIELDS])
    cond = (F.col("looked_up") & (F.col("company_code") == F.col("_cc"))
            & (F.col("order_id") == F.col("_oid")) & (spread("order_id") == spread("_oid")))
    joined = lines.join(pays, cond, "left")
    return joined.select(*lines.columns, "payment_http_status", *[f"p_{n}" for n in PAYMENT_FIELDS],
                         F.col("payment_http_status").isNotNull().alias("payment_fetched"),
                         F.coalesce(F.col("_payment_usable"), F.lit(False)).alias("payment_usable"))


def outcome_case(df: DataFrame) -> Column:
    """Outcome case 1-5, first match wins."""
    return (F.when(~F.col("usable"), F.lit(1))
            .when(F.col("null_element"), F.lit(2))
            .when(~F.col("looked_up"), F.lit(3))
            .when(~F.col("payment_usable"), F.lit(4))
            .otherwise(F.lit(5)))


def _reply_problem(fetched: Column, status: Column) -> Column:
    return (F.when(~fetched, F.lit("no stored reply"))
            .when((status < 200) | (status > 299), F.concat(F.lit("HTTP status "), status.cast("string")))
            .otherwise(F.lit("reply body is not a JSON object")))


def reconciliation_detail(requests: DataFrame, tenants: DataFrame, order_responses: DataFrame,
                          payment_responses: DataFrame) -> DataFrame:
    """Every kept request line with its documents, flags, outcome case and error message."""
    listed = keep_listed(payment_responses, ["order_id"], read_order_ids(requests).select("order_id"))
    df = with_payments(order_lines(requests, tenants, order_responses), listed)
    df = df.select("*", outcome_case(df).alias("outcome"))
    oc = F.col("outcome")
    error = (F.when(oc == 1, F.concat(F.lit(ORDER_ERROR), _reply_problem(F.col("fetched"), F.col("http_status"))))
             .when(oc == 2, F.lit(UNEXPECTED_ERROR + "null element in paymentData.transactions"))
             .when(oc == 4, F.concat(F.lit(PAYMENT_ERROR),
                                     _reply_problem(F.col("payment_fetched"), F.col("payment_http_status")))))
    reason = (F.when(oc == 1, F.when(~F.col("fetched"), F.lit("order_not_fetched"))
                     .when((F.col("http_status") < 200) | (F.col("http_status") > 299), F.lit("order_http"))
                     .otherwise(F.lit("order_unparseable")))
              .when(oc == 2, F.lit("unexpected"))
              .when(oc == 4, F.when(~F.col("payment_fetched"), F.lit("payment_missing"))
                    .when((F.col("payment_http_status") < 200) | (F.col("payment_http_status") > 299),
                          F.lit("payment_http"))
                    .otherwise(F.lit("payment_unparseable"))))
    return df.select("*", oc.isin(3, 5).alias("success"), error.alias("errorMessage"),
                     reason.alias("failure_reason"))


def reconcile(detail: DataFrame) -> DataFrame:
    """The 23 report columns (plus ``pos``) from :func:`reconciliation_detail`."""
    oc = F.col("outcome")
    order_ok = oc >= 3
    pay_ok = oc == 5

    def o(c: Column) -> Column:
        return F.when(order_ok, c)

    def p(name: str) -> Column:
        return F.when(pay_ok, F.col(f"p_{name}"))

    return detail.select(
        "pos",
        o(F.col("hostname")).alias("hostname"),
        F.col("order_id").alias("orderId"),
        o(to_local_time(F.col("creationDate"))).alias("creationDate"),
        o(to_local_time(F.col("cancellation_date"))).alias("CancellationDate"),
        o(to_local_time(F.col("cancellation_request_date"))).alias("cancellationRequestDate"),
        o(F.col("vtexPaymentId")).alias("vtexPaymentId"),
        o(F.col("paymentSystem")).alias("paymentSystem"),
        o(F.col("paymentSystemName")).alias("paymentSystemName"),
        o(F.col("status")).alias("orderStatus"),
        o(F.col("statusDescription")).alias("orderStatusDescription"),
        o(F.col("isCompleted")).alias("orderIsCompleted"),
        F.when(pay_ok, reformat_wall_clock(F.col("p_paymentDate"))).alias("paymentDate"),
        p("status").alias("paymentStatus"),
        *[p(n).alias(n) for n in PAYMENT_FIELDS[2:]],
        "success", "errorMessage")


def reconcile_orders(requests: DataFrame, tenants: DataFrame, order_responses: DataFrame,
                     payment_responses: DataFrame) -> DataFrame:
    """One 24-column row (``pos`` and the 23 report columns) per kept request line."""
    return reconcile(reconciliation_detail(requests, tenants, order_responses, payment_responses))


def order_outcome(detail: DataFrame) -> DataFrame:
    """Per kept request line: outcome case 1-5, success flag and error message."""
    return detail.select("pos", F.col("order_id").alias("orderId"), F.col("outcome").cast("int"),
                         "success", "errorMessage")


def outcome_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Request lines whose outcome differs between two runs over the same list (both :func:`reconciliation_detail`).

    A line's outcome depends on its tenant and order id alone, so the earlier run
    is reduced to one row for each.
    """
    old = before.groupBy(F.col("tenant_key").alias("_tenant"), F.col("order_id").alias("_order")).agg(
        F.min("outcome").alias("_outcome"), F.min("success").alias("_success"))
    same = ((F.col("tenant_key") == F.col("_tenant")) & (F.col("order_id") == F.col("_order"))
            & (spread("order_id") == spread("_order")))
    return after.join(old, same).where("outcome <> _outcome").select(
        "pos", F.col("order_id").alias("orderId"), F.col("_outcome").cast("int").alias("outcome_before"),
        F.col("outcome").cast("int").alias("outcome_after"), F.col("_success").alias("success_before"),
        F.col("success").alias("success_after"))


def order_summary(detail: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per tenant: total, succeeded and failed lines and truncated percentages.

    Tenants without lines get zeros; percentages are 0 when total is 0.
    """
    counts = detail.groupBy(F.col("tenant_key").alias("tenant")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("success")).alias("succeeded"))
    df = tenants.select("tenant").join(counts, "tenant", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    ok = F.coalesce(F.col("succeeded"), F.lit(0)).cast("bigint")
    df = df.select("tenant", total.alias("total"), ok.alias("succeeded"), (total - ok).alias("failed"))

    def pct(n: str) -> Column:
        # integer division, truncating: 2 of 3 gives 66
        return F.expr(f"CASE WHEN total > 0 THEN {n} * 100 div total ELSE 0 END").cast("bigint")

    return df.select("tenant", "total", "succeeded", "failed", pct("succeeded").alias("success_pct"),
                     pct("failed").alias("failure_pct"))


def order_failure_reasons(detail: DataFrame) -> DataFrame:
    """Per tenant and failure reason: failed lines and distinct order ids."""
    return (detail.filter(~F.col("success"))
            .groupBy(F.col("tenant_key").alias("tenant"), F.col("failure_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")))


def join_orders(lines: DataFrame) -> DataFrame:
    """Per kept request line: whether a reply is stored and whether the current one is usable."""
    return lines.select("pos", "order_id", "fetched", F.col("usable").alias("found"),
                        F.col("http_status").cast("int"))


def join_payments(detail: DataFrame) -> DataFrame:
    """Per kept request line: whether the payment is looked up, found, and its status."""
    lk = F.col("looked_up")
    return detail.select("pos", lk.alias("looked_up"),
                         F.when(lk, F.col("payment_usable")).alias("payment_found"),
                         F.when(lk, F.col("p_status")).alias("payment_status"))


def usable_orders(order_responses: DataFrame) -> DataFrame:
    """Current order documents whose reply is usable."""
    return current_orders(order_responses).filter("usable")


def payment_lookup_gate(order_responses: DataFrame) -> DataFrame:
    """Usable orders with their first payment system name and whether it skips the lookup."""
    d = usable_orders(order_responses)
    name = F.when(F.length("paymentSystemName") > 0, F.col("paymentSystemName"))
    return d.select("tenant", "order_id", name.alias("payment_system_name"),
                    skips_payment_lookup(F.col("paymentSystemName")).alias("skip"))


def first_payment(order_responses: DataFrame) -> DataFrame:
    """Usable orders with the first payment of the first transaction and the null-element flag."""
    d = usable_orders(order_responses)
    return d.select("tenant", "order_id", "vtexPaymentId", "paymentSystem", "paymentSystemName",
                    "null_element")


def cancellation_dates(order_responses: DataFrame) -> DataFrame:
    """Usable orders with raw and Lima-time cancellation and cancellation-request dates."""
    d = usable_orders(order_responses)
    return d.select("tenant", "order_id", F.col("cancellation_date").alias("cancellation_raw"),
                    F.col("cancellation_request_date").alias("request_raw"),
                    to_local_time(F.col("cancellation_date")).alias("CancellationDate"),
                    to_local_time(F.col("cancellation_request_date")).alias("cancellationRequestDate"))


def creation_local_time(order_responses: DataFrame) -> DataFrame:
    """Usable orders with their creation date text and its Lima local time."""
    d = usable_orders(order_responses)
    return d.select("tenant", "order_id", F.col("creationDate").alias("raw"),
                    to_local_time(F.col("creationDate")).alias("local"))


def payment_wall_clock(payment_responses: DataFrame) -> DataFrame:
    """Usable payments with their payment date text reprinted at its wall-clock time."""
    d = current_payments(payment_responses).filter("usable")
    return d.select("company_code", "order_id", F.col("paymentDate").alias("raw"),
                    reformat_wall_clock(F.col("paymentDate")).alias("out"))


def parse_order_docs(order_responses: DataFrame) -> DataFrame:
    """Current order reply per (tenant, order id) with its typed document fields."""
    return current_orders(order_responses).select(
        "tenant", "order_id", "fetched_at", "http_status", "usable", "status", "statusDescription",
        "isCompleted", "creationDate", "hostname", "cancellation_date",
        F.col("n_transactions").cast("int"))


def parse_payment_docs(payment_responses: DataFrame) -> DataFrame:
    """Current payment reply per (company code, order id) with its ten fields."""
    return current_payments(payment_responses).select(
        "company_code", "order_id", "http_status", "usable", *PAYMENT_FIELDS)


def order_reply_retries(order_responses: DataFrame) -> DataFrame:
    """Per tenant: orders fetched, orders fetched more than once, and re-fetches that changed status.

    ``status_changed`` counts orders whose stored replies carry more than one
    HTTP status (for example a 503 followed by a 200); ``stored_twice``
    counts orders with the very same reply stored more than once.
    """
    per_order = order_responses.groupBy("tenant", "order_id").agg(
        F.count(F.lit(1)).alias("_replies"),
        F.count_distinct("http_status").alias("_statuses"),
        F.count_distinct("fetched_at", "http_status", F.coalesce("body", F.lit(""))).alias("_distinct"))
    return per_order.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_replies") > 1).alias("refetched"),
        F.count_if(F.col("_statuses") > 1).alias("status_changed"),
        F.count_if(F.col("_distinct") < F.col("_replies")).alias("stored_twice"),
        F.sum("_replies").cast("bigint").alias("replies"))


def payment_status_mix(detail: DataFrame) -> DataFrame:
    """Per tenant, payment status and method: reconciled lines and distinct orders.

    Only lines whose payment was found (outcome 5) have a payment status;
    skipped payment systems appear with status ``SKIPPED`` and failed lines
    are left out.
    """
    ok = detail.filter(F.col("success"))
    status = F.when(F.col("outcome") == 3, F.lit("SKIPPED")).otherwise(F.col("p_status"))
    method = F.when(F.col("outcome") == 3, F.col("paymentSystemName")).otherwise(F.col("p_paymentMethod"))
    return (ok.groupBy(F.col("tenant_key").alias("tenant"), status.alias("payment_status"),
                       method.alias("payment_method"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")))
