"""Sales extracts: decrypt protected customer columns, pad national ids, de-duplicate.

Customer fields are stored as AES-256-GCM ciphertext with a random IV, so two
copies of one line differ in bytes; duplicates can only be removed after
decryption.  The five keys come from a key table and are attached to every
line through a one-row DataFrame (one aggregate over the key table), which is
broadcast: its size is fixed by construction, whatever the size of the key
table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_ops.functions.crypto import decrypt_text, pad_national_id
from retail_ops.functions.text import render_cell, trim_control
from retail_ops.sources.tables import SALES_COLUMNS

# Protected column -> short name used for its key column and plaintext.
PROTECTED = {
    "customer_document": "document",
    "customer_name": "name",
    "customer_last_name": "last_name",
    "customer_email": "email",
    "customer_phone": "phone",
}


@dataclass(frozen=True)
class Profile:
    """A tenant profile: output layout, associated data and key codes."""

    name: str
    upper_case: bool
    with_source: bool
    aad: str | None          # None: the row's internal_code; else this literal text
    key_codes: tuple          # key code per protected column, in PROTECTED order

    def columns(self) -> list[str]:
        return [c for c in SALES_COLUMNS if self.with_source or c != "source"]

    def out_name(self, c: str) -> str:
        return c.upper() if self.upper_case else c

    def aad_column(self) -> Column:
        return F.col("internal_code") if self.aad is None else F.lit(self.aad)


# 46 upper-case columns, the row's internal_code as associated data.
ROW_AAD = Profile("row_aad", True, True, None,
                  ("C_ID", "C_NAME", "C_LAST_NAME", "C_EMAIL", "C_TELEPHONE"))
# 45 lower-case columns without source, the constant '1' as associated data.
CONST_AAD = Profile("const_aad", False, False, "1",
                    ("C_DOCUMENT", "C_NAME", "C_LAST_NAME", "C_EMAIL", "C_TELEPHONE"))
PROFILES = {p.name: p for p in (ROW_AAD, CONST_AAD)}


def default_partition_date(lines: DataFrame) -> dt.date:
    """The partition date with the most rows, the earliest on ties.

    Reads only the partition column; the result is one value, so it is
    fetched to the driver and used as a literal, which lets Spark prune
    partitions in the extract that follows.
    """
    row = (lines.groupBy("partition_date").count()
           .orderBy(F.desc("count"), F.asc("partition_date")).select("partition_date").first())
    if row is None:
        raise ValueError("the sales view is empty")
    return row[0]


def scan_partition(lines: DataFrame, date: dt.date) -> DataFrame:
    """Rows of one partition date, all columns unchanged."""
    return lines.filter(F.col("partition_date") == F.lit(date))


def key_row(keys: DataFrame, profile: Profile = ROW_AAD) -> DataFrame:
    """One row holding the key of each protected column as ``key_<short name>``.

    A code that is missing or present more than once fails the job: a
    missing key would otherwise empty the extract and a repeated one would
    multiply its rows.
    """
    aggs = []
    for code, short in zip(profile.key_codes, PROTECTED.values()):
        hit = F.col("code") == code
        aggs += [F.count_if(hit).alias(f"_n_{short}"), F.max(F.when(hit, F.col("key"))).alias(f"_k_{short}")]
    row = keys.agg(*aggs)
    counts = [F.col(f"_n_{short}") == 1 for short in PROTECTED.values()]
    all_once = counts[0]
    for c in counts[1:]:
        all_once = all_once & c
    codes = ", ".join(profile.key_codes)
    msg = F.lit(f"each key code ({codes}) must occur exactly once in the key table")
    # The filter is evaluated while the one-row table is built, so a bad key
    # table fails the job even when the column it concerns holds only nulls.
    checked = row.filter(F.when(all_once, F.lit(True)).otherwise(F.raise_error(msg).cast("boolean")))
    return checked.select(*[F.col(f"_k_{short}").alias(f"key_{short}") for short in PROTECTED.values()])


def attach_keys(lines: DataFrame, keys: DataFrame, profile: Profile = ROW_AAD) -> DataFrame:
    """Every line with the five key columns (a broadcast one-row cross join)."""
    return lines.crossJoin(F.broadcast(key_row(keys, profile)))


def decrypt_lines(lines: DataFrame, keys: DataFrame, profile: Profile = ROW_AAD,
                  on_error: str = "fail") -> DataFrame:
    """Lines with the five protected columns replaced by their plaintext.

    ``customer_document`` is padded (:func:`pad_national_id`) after
    decryption.  Key columns are dropped again in the same projection.
    """
    keyed = attach_keys(lines, keys, profile)
    aad = profile.aad_column()
    cols = []
    for c in lines.columns:
        if c in PROTECTED:
            plain = decrypt_text(F.col(c), F.col(f"key_{PROTECTED[c]}"), aad, on_error)
            if c == "customer_document":
                plain = pad_national_id(plain, F.col("customer_document_type"))
            cols.append(plain.alias(c))
        else:
            cols.append(F.col(c))
    return keyed.select(*cols)


def layout(df: DataFrame, profile: Profile = ROW_AAD) -> DataFrame:
    """The profile's fixed column order and case."""
    return df.select(*[F.col(c).alias(profile.out_name(c)) for c in profile.columns()])


def sales_extract(lines: DataFrame, keys: DataFrame, date: dt.date | None,
                  profile: Profile = ROW_AAD, on_error: str = "fail") -> DataFrame:
    """Decrypted, padded, de-duplicated lines of one partition date (all dates when None).

    A value that does not decrypt fails the job, or becomes null with
    ``on_error='null'``.
    """
    scoped = lines if date is None else scan_partition(lines, date)
    return layout(decrypt_lines(scoped, keys, profile, on_error), profile).distinct()


# Tasks that write one partition date of a backfill.
DATE_SLICES = 8


def backfill_extract(lines: DataFrame, keys: DataFrame, profile: Profile = ROW_AAD) -> DataFrame:
    """The extract of every partition date at once, clustered by date for a partitioned write.

    One shuffle on (partition date, slice of the row's hash) serves both
    needs: equal rows fall into the same slice, so duplicates meet in one task
    for the de-duplication, and a date is written by at most ``DATE_SLICES``
    tasks.  The input is read and decrypted once.
    """
    df = layout(decrypt_lines(lines, keys, profile), profile)
    cols = df.columns
    hashed = df.withColumn("_row_hash", F.xxhash64(*cols))
    part = profile.out_name("partition_date")
    sliced = hashed.withColumn("_slice", F.pmod("_row_hash", F.lit(DATE_SLICES)))
    return sliced.repartition(part, "_slice").dropDuplicates([*cols, "_row_hash", "_slice"]).drop("_row_hash", "_slice")


def distinct_sales(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Per partition date: stored lines and distinct lines after decryption and padding."""
    plain = layout(decrypt_lines(lines, keys, ROW_AAD), ROW_AAD)
    copies = plain.groupBy(*plain.columns).count()
    return copies.groupBy(F.col("PARTITION_DATE").alias("partition_date")).agg(
        F.sum("count").cast("bigint").alias("stored_lines"),
        F.count(F.lit(1)).alias("distinct_lines"))


def decrypt_columns(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Plaintext of the five protected columns of every line (no padding)."""
    keyed = attach_keys(lines, keys, ROW_AAD)
    aad = ROW_AAD.aad_column()
    return keyed.select("internal_code", "sku_code", *[
        decrypt_text(F.col(c), F.col(f"key_{s}"), aad).alias(s) for c, s in PROTECTED.items()])


def pad_documents(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Every line with its decrypted national id, raw and padded."""
    keyed = attach_keys(lines.select("internal_code", "customer_document_type", "customer_document"),
                        keys, ROW_AAD)
    raw = decrypt_text(F.col("customer_document"), F.col("key_document"), ROW_AAD.aad_column())
    return keyed.select("internal_code", "customer_document_type", raw.alias("document_raw")) \
        .withColumn("document", pad_national_id(F.col("document_raw"), F.col("customer_document_type")))


def render_cells(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Report rendering of a few cells, the decrypted e-mail among them."""
    keyed = attach_keys(lines.select("internal_code", "sku_code", "product_name", "sale_store_name",
                                     "category_name", "customer_email"), keys, ROW_AAD)
    email = decrypt_text(F.col("customer_email"), F.col("key_email"), ROW_AAD.aad_column())
    return keyed.select("internal_code", "sku_code",
                        *[render_cell(F.col(c)).alias(c)
                          for c in ("product_name", "sale_store_name", "category_name")],
                        render_cell(email).alias("customer_email"))


def customer_history(lines: DataFrame, keys: DataFrame, profile: Profile = ROW_AAD) -> DataFrame:
    """One row per document type and padded document: sales, first and last purchase, latest e-mail and phone.

    Repeated lines change nothing, so they need not be removed first.  Lines of one
    sale and day are put together before the customers are, which keeps a document
    used for very many sales from gathering in one task.
    """
    plain = decrypt_lines(lines, keys, profile).where("customer_document is not null")
    days = plain.groupBy(F.col("customer_document_type").alias("document_type"), F.col("customer_document").alias("document"),
                         "internal_code", "sale_date").agg(F.min("customer_email").alias("_email"), F.min("customer_phone").alias("_phone"))
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("sale_date", "internal_code", c)))[c]
    return days.groupBy("document_type", "document").agg(
        F.count_distinct("internal_code").alias("sales"), F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"),
        latest("_email").alias("email"), latest("_phone").alias("phone"))


def match_orders_to_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order id of ``orders`` (usable documents: order_id, status) or ``lines``, with a finding."""
    sold = lines.where("order_id is not null").groupBy(F.col("order_id").alias("_sold")).agg(
        F.count_distinct("internal_code").alias("_sales"), F.min("sale_date").alias("first_sale_date"))
    sales = F.coalesce("_sales", F.lit(0))
    finding = (F.when(F.col("order_id").isNull(), "sale_without_order")
               .when((F.col("status") == "canceled") & (sales > 0), "canceled_but_sold")
               .when((F.col("status") == "invoiced") & (sales == 0), "invoiced_without_sale").otherwise("ok"))
    return orders.select("order_id", "status").join(sold, F.col("order_id") == F.col("_sold"), "full").select(
        F.coalesce("order_id", "_sold").alias("order_id"), F.col("status").alias("order_status"), sales.alias("sales"),
        "first_sale_date", finding.alias("finding"))


RULE_WIDTH = 80


def report_lines(extract: DataFrame) -> DataFrame:
    """Text lines of the tab-separated report: header, an 80-dash rule, one line per row.

    Returns ``(part, text)`` where part 0 holds the header and the rule (in
    that order, one partition) and part 1 the row lines, so that a text
    write puts the header block in the first output file.
    """
    spark = extract.sparkSession
    head = spark.createDataFrame([(0, 0, "\t".join(extract.columns)), (0, 1, "-" * RULE_WIDTH)],
                                 "part int, seq int, text string").coalesce(1)
    cells = [render_cell(F.col(c)) for c in extract.columns]
    rows = extract.select(F.lit(1).alias("part"), F.lit(0).alias("seq"),
                          trim_control(F.concat_ws("\t", *cells)).alias("text"))
    return head.select("part", "seq", trim_control(F.col("text")).alias("text")).unionByName(rows)


def late_sales_lines(lines: DataFrame) -> DataFrame:
    """Per partition date: stored lines, lines stored after their sale date, and the largest lag.

    A line sits in a later partition when it reached the warehouse after
    its sale day; a one-date extract by partition then misses it for its
    sale day.  Reads no protected column.
    """
    lag = F.datediff(F.col("partition_date"), F.col("sale_date"))
    return lines.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag > 0).alias("late_lines"),
        F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).alias("max_lag_days"))
