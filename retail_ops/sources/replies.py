"""Stored HTTP replies: pick the current reply per key and parse its JSON body.

A reply table holds one row per fetch: key columns, ``fetched_at``,
``http_status`` and the raw ``body``.  Keys may have been fetched several
times (retries, re-fetches, rows stored twice).  The current reply of a key
is the one with the latest ``fetched_at``; ties go to the smallest
``http_status`` and then to the smallest non-null body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A field after the body that shows where it ends.
SEAL = "_seal"

# Nested parts of an order document.
CANCELLATION = "struct<CancellationDate:string>"
CANCELLATION_REQUESTS = "array<struct<cancellationRequestDate:string>>"
PAYMENT_DATA = ("struct<transactions:array<struct<payments:array<"
                "struct<id:string,paymentSystem:string,paymentSystemName:string>>>>>")

# Fields of an order document that the jobs use; unknown fields are ignored.
# All are read as text first, so a part of another shape than expected (a text in
# place of an object) leaves the rest of the document readable.
ORDER_BODY = T.StructType([T.StructField(n, T.StringType()) for n in (
    "status", "statusDescription", "isCompleted", "creationDate", "hostname", "cancellationData",
    "cancellationRequests", "paymentData")])

# The ten fields of a payment status document, all kept as text.
PAYMENT_FIELDS = ("paymentDate", "status", "paymentMethod", "cardIssuer", "cardBrand",
                  "purchaseType", "trxType", "trxStatus", "trxResponse", "message")
PAYMENT_BODY = T.StructType([T.StructField(n, T.StringType()) for n in PAYMENT_FIELDS])

_MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, from its wall-clock fields.

    Casting a ``timestamp_ntz`` to ``timestamp`` (as ``timestampdiff`` and
    ``unix_micros`` do) goes through the session time zone and can make two
    different wall-clock times equal inside a daylight-saving gap; the date
    and time-of-day fields never do.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with microsecond fraction
    return (F.unix_date(F.to_date(ts)).cast("long") * _MICROS_PER_DAY
            + F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def recency_rank(fetched_at: str = "fetched_at", status: str = "http_status",
                 body: str = "body") -> list[Column]:
    """Sort key whose smallest value is the current reply.

    Latest fetch first (negated wall-clock microseconds), then the smallest
    status, then non-null bodies before null ones, then the smallest body.
    """
    micros = wall_clock_micros(F.col(fetched_at))
    return [(-micros).alias("_neg_micros"), F.col(status).alias("_status"),
            F.col(body).isNull().alias("_no_body"), F.col(body).alias("_body")]


def latest_reply(replies: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with the current reply's ``fetched_at``, ``http_status`` and ``body``.

    Written as ``min(struct(rank..., row))`` so that Spark aggregates
    partially before the shuffle: repeated fetches of a key collapse on the
    map side and a hot key never gathers all its rows in one task.  The
    buffer holds text, so Spark runs it as a sort-based aggregate, which
    spills instead of failing when a task's keys do not fit in memory.
    """
    best = F.min(F.struct(*recency_rank(), F.col("fetched_at").alias("_fetched_at")))
    return (replies.groupBy(*keys).agg(best.alias("_r"))
            .select(*keys, F.col("_r._fetched_at").alias("fetched_at"),
                    F.col("_r._status").alias("http_status"),
                    F.col("_r._body").alias("body")))


def is_2xx(status: Column) -> Column:
    """True for an HTTP status from 200 to 299."""
    return (status >= 200) & (status <= 299)


def parse_json_object(body: Column, schema: T.StructType) -> Column:
    """Parse ``body`` with ``schema``; null unless the whole body is one JSON object.

    Spark's parser stops at the end of the first value and takes what follows for
    nothing.  The body is therefore read as the first of two array elements.  The
    second holds the body's own hash, so it is only found when nothing but one
    complete value comes before it.
    """
    seal = F.xxhash64(body).cast("string")
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{SEAL}":"'), seal, F.lit('"}]')),
                       T.ArrayType(T.StructType([*schema.fields, T.StructField(SEAL, T.StringType())])),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(pair) == 2) & (F.get(pair, F.lit(1))[SEAL] == seal), F.get(pair, F.lit(0)))


def _to_boolean(text: Column) -> Column:
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def order_documents(current: DataFrame) -> DataFrame:
    """Typed order documents from current replies ``(tenant, order_id, fetched_at, http_status, body)``.

    ``usable`` is true for a 2xx reply whose body is a JSON object; every
    document column is null otherwise.  Besides the document fields the
    result carries the first payment of the first transaction and
    ``null_element``: true when that transaction or that payment is an
    explicit JSON null.
    """
    doc = parse_json_object(F.col("body"), ORDER_BODY)
    parsed = current.select(
        "tenant", "order_id", "fetched_at", "http_status",
        F.when(is_2xx(F.col("http_status")), doc).alias("_d"))
    parsed = parsed.select("*", *[F.from_json(F.col("_d")[part], shape).alias(name) for part, shape, name in (
        ("cancellationData", CANCELLATION, "_cancellation"), ("cancellationRequests", CANCELLATION_REQUESTS, "_requests"),
        ("paymentData", PAYMENT_DATA, "_payment"))])
    d = F.col("_d")
    txs = F.col("_payment")["transactions"]
    tx0 = F.get(txs, 0)
    pays = tx0["payments"]
    p0 = F.get(pays, 0)
    null_element = ((F.coalesce(F.size(txs), F.lit(0)) > 0) & tx0.isNull()) | \
                   ((F.coalesce(F.size(pays), F.lit(0)) > 0) & p0.isNull())
    return parsed.select(
        "tenant", "order_id", "fetched_at", "http_status",
        d.isNotNull().alias("usable"),
        d["status"].alias("status"),
        d["statusDescription"].alias("statusDescription"),
        _to_boolean(d["isCompleted"]).alias("isCompleted"),
        d["creationDate"].alias("creationDate"),
        d["hostname"].alias("hostname"),
        F.col("_cancellation")["CancellationDate"].alias("cancellation_date"),
        F.get(F.col("_requests"), 0)["cancellationRequestDate"].alias("cancellation_request_date"),
        F.when(txs.isNotNull(), F.size(txs)).alias("n_transactions"),
        F.when(d.isNotNull(), F.coalesce(null_element, F.lit(False))).alias("null_element"),
        p0["id"].alias("vtexPaymentId"),
        p0["paymentSystem"].alias("paymentSystem"),
        p0["paymentSystemName"].alias("paymentSystemName"),
    )


def payment_documents(current: DataFrame) -> DataFrame:
    """Typed payment documents from current replies ``(company_code, order_id, ..., body)``."""
    doc = parse_json_object(F.col("body"), PAYMENT_BODY)
    parsed = current.select("company_code", "order_id", "fetched_at", "http_status",
                            F.when(is_2xx(F.col("http_status")), doc).alias("_d"))
    return parsed.select("company_code", "order_id", "fetched_at", "http_status",
                         F.col("_d").isNotNull().alias("usable"),
                         *[F.col("_d")[n].alias(n) for n in PAYMENT_FIELDS])
