"""Sales extracts: decryption, padding, de-duplication after decryption, key checks, plans."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from retail_ops.functions.crypto import encrypt_text
from retail_ops.operators import sales as ops
from retail_ops.plans import sales as plans
from tests.compare import plan_text
from tests.conftest import table_dir

D = dt.date(2026, 3, 1)


ALL_CODES = ("C_ID", "C_DOCUMENT", "C_NAME", "C_LAST_NAME", "C_EMAIL", "C_TELEPHONE")


def _keys(spark, codes=ALL_CODES):
    # Made-up keys for the test.
    return spark.createDataFrame([(c, bytes([ALL_CODES.index(c) + 1]) * 32) for c in codes],
                                 "code string, key binary")


def _lines(spark, keys, plain_rows):
    """Sales lines with every column null except the ones given, protected ones encrypted."""
    base = spark.read.parquet(table_dir("sf0.001") + "/invoice_lines.parquet").limit(0)
    cols = {c: F.lit(None).cast(base.schema[c].dataType) for c in base.columns}
    rows = spark.createDataFrame(plain_rows, "partition_date date, internal_code string, doc string, "
                                             "doc_type string, name string, sku_code string")
    kr = ops.key_row(keys)
    df = rows.crossJoin(kr)
    cols.update({
        "partition_date": F.col("partition_date"), "sale_date": F.col("partition_date"),
        "internal_code": F.col("internal_code"), "sku_code": F.col("sku_code"),
        "customer_document_type": F.col("doc_type"),
        "customer_document": encrypt_text(F.col("doc"), F.col("key_document"), F.col("internal_code")),
        "customer_name": encrypt_text(F.col("name"), F.col("key_name"), F.col("internal_code")),
    })
    return df.select(*[cols[c].alias(c) for c in base.columns])


def test_extract_removes_copies_only_after_decryption(spark):
    keys = _keys(spark)
    lines = _lines(spark, keys, [
        (D, "S1", "123", "DNI", "Ana", "K1"), (D, "S1", "123", "DNI", "Ana", "K1"),   # same sale twice
        (D, "S1", "00000123", "DNI", "Ana", "K1"),                                      # equal after padding
        (D, "S2", "123", "CE", None, "K1"), (D, "S3", "  123456", "DNI", "Ñu ", "K2"),
        (D - dt.timedelta(days=1), "S9", "1", "DNI", "x", "K9")])
    out = ops.sales_extract(lines, keys, D).collect()
    got = sorted((r["INTERNAL_CODE"], r["CUSTOMER_DOCUMENT"], r["CUSTOMER_NAME"]) for r in out)
    assert got == [("S1", "00000123", "Ana"), ("S2", "123", None), ("S3", "  123456", "Ñu ")]
    assert len(out[0]) == 46 and "S9" not in [r["INTERNAL_CODE"] for r in out]


@pytest.mark.parametrize("codes", [("C_ID", "C_NAME", "C_LAST_NAME", "C_EMAIL"),
                                   ("C_ID", "C_ID", "C_NAME", "C_LAST_NAME", "C_EMAIL", "C_TELEPHONE")])
def test_missing_or_repeated_key_fails(spark, codes):
    good = _keys(spark)
    lines = _lines(spark, good, [(D, "S1", "1", "DNI", "a", "K")])
    with pytest.raises(Exception, match="exactly once"):
        ops.sales_extract(lines, _keys(spark, codes), D).collect()


def test_wrong_key_fails_the_job(spark):
    keys = _keys(spark)
    lines = _lines(spark, keys, [(D, "S1", "1", "DNI", "a", "K")])
    other = keys.withColumn("key", F.when(F.col("code") == "C_NAME", F.lit(bytes(32))).otherwise(F.col("key")))
    with pytest.raises(Exception):
        ops.sales_extract(lines, other, D).collect()
    soft = ops.sales_extract(lines, other, D, on_error="null").first()
    assert soft["CUSTOMER_NAME"] is None and soft["CUSTOMER_DOCUMENT"] == "00000001"


def test_distinct_sales_law_and_backfill_law(spark, run_dir):
    base = table_dir("sf0.001")
    counts = plans.distinct_sales(spark, base)
    assert counts.filter("distinct_lines > stored_lines").count() == 0
    stored = spark.read.parquet(base + "/invoice_lines.parquet").count()
    assert counts.agg(F.sum("stored_lines")).first()[0] == stored
    back = plans.sales_extract_backfill(spark, base, run_dir + "/extract")
    d = ops.default_partition_date(spark.read.parquet(base + "/invoice_lines.parquet"))
    one = plans.sales_extract(spark, base, d)
    part = back.filter(F.col("PARTITION_DATE") == F.lit(d))
    assert part.exceptAll(one).count() == 0 and one.exceptAll(part).count() == 0
    total = counts.agg(F.sum("distinct_lines")).first()[0]
    assert back.count() == total
    # a rerun finds every date written and adds nothing
    assert plans.sales_extract_backfill(spark, base, run_dir + "/extract").count() == total


def test_extract_plan_prunes_and_broadcasts_keys(spark):
    base = table_dir("sf0.01")
    plan = plan_text(plans.sales_extract(spark, base, D))
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan
    assert "PushedFilters: [IsNotNull(partition_date), EqualTo(partition_date" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "aesdecrypt" in plan.lower().replace("_", "")
    # keys travel as columns, never as literals in the plan
    for r in spark.read.parquet(base + "/cipher_keys.parquet").collect():
        assert r["key"].hex().upper() not in plan.upper()


def test_tsv_report_layout(spark, run_dir):
    lines = plans.write_sales_tsv(spark, table_dir("sf0.001"), None, run_dir).orderBy("line_no").collect()
    assert lines[0]["text"].split("\t")[0] == "PARTITION_DATE" and len(lines[0]["text"].split("\t")) == 46
    assert lines[1]["text"] == "-" * 80
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    assert all(len(r["text"].split("\t")) == 46 for r in lines[2:])


def test_adhoc_sql_with_parameters(spark):
    base = table_dir("sf0.001")
    df = plans.adhoc_sql(spark, base, "SELECT count(*) AS n FROM invoice_lines WHERE sale_store_code = :store",
                         args={"store": "T0117"})
    want = spark.read.parquet(base + "/invoice_lines.parquet").filter("sale_store_code = 'T0117'").count()
    assert df.first()["n"] == want
    assert plans.adhoc_sql(spark, base).agg(F.sum("lines")).first()[0] == \
        spark.read.parquet(base + "/invoice_lines.parquet").count()


def _plain_rows(spark, base, date):
    """Lines of one date decrypted with Spark's aes_decrypt directly, as Python tuples."""
    lines = spark.read.parquet(base + "/invoice_lines.parquet").filter(F.col("partition_date") == F.lit(date))
    keys = {r["code"]: r["key"] for r in spark.read.parquet(base + "/cipher_keys.parquet").collect()}
    codes = {"customer_document": "C_ID", "customer_name": "C_NAME", "customer_last_name": "C_LAST_NAME",
             "customer_email": "C_EMAIL", "customer_phone": "C_TELEPHONE"}
    cols = []
    for c in lines.columns:
        if c in codes:
            key = F.unhex(F.lit(keys[codes[c]].hex()))
            cols.append(F.aes_decrypt(F.col(c), key, F.lit("GCM"), F.lit("DEFAULT"),
                                      F.col("internal_code").cast("binary")).cast("string").alias(c))
        else:
            cols.append(F.col(c))
    return [r.asDict() for r in lines.select(*cols).collect()]


def test_extract_matches_brute_force(spark):
    base = table_dir("sf0.01")
    date = ops.default_partition_date(spark.read.parquet(base + "/invoice_lines.parquet"))
    want = set()
    for row in _plain_rows(spark, base, date):
        doc, kind = row["customer_document"], row["customer_document_type"]
        if kind == "DNI" and doc is not None and len(doc) < 8:
            doc = ("00000000" + doc.strip(" "))[-8:]
        row["customer_document"] = doc
        want.add(tuple(row[c] for c in ops.SALES_COLUMNS))
    got = {tuple(r) for r in plans.sales_extract(spark, base, date).collect()}
    assert got == want


def test_rewriting_one_backfill_date_keeps_the_others(spark, run_dir):
    base = table_dir("sf0.001")
    out = run_dir + "/extract"
    plans.sales_extract_backfill(spark, base, out)
    before = {(r[0], r[1]) for r in spark.read.parquet(out).groupBy("PARTITION_DATE").count().collect()}
    date = sorted(before)[len(before) // 2][0]
    files_before = {p for p in os.listdir(out) if p.startswith("PARTITION_DATE=")}
    plans.rewrite_sales_date(spark, base, out, date)
    after = {(r[0], r[1]) for r in spark.read.parquet(out).groupBy("PARTITION_DATE").count().collect()}
    assert after == before
    files_after = {p for p in os.listdir(out) if p.startswith("PARTITION_DATE=")}
    assert files_after == files_before


def test_partitioned_view_reads_one_date_folder(spark, run_dir):
    src = table_dir("sf0.01")
    base = os.path.join(run_dir, "tables")
    spark.read.parquet(src + "/invoice_lines.parquet").write.partitionBy("partition_date") \
        .parquet(base + "/invoice_lines.parquet")
    spark.read.parquet(src + "/cipher_keys.parquet").write.parquet(base + "/cipher_keys.parquet")
    date = ops.default_partition_date(spark.read.parquet(src + "/invoice_lines.parquet"))
    df = plans.sales_extract(spark, base, date)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(partition_date" in plan and "(partition_date" in plan
    want = plans.sales_extract(spark, src, date)
    assert df.exceptAll(want).count() == 0 and want.exceptAll(df).count() == 0


def test_backfill_restart_finishes_missing_dates_only(spark, run_dir):
    import shutil

    base = table_dir("sf0.001")
    out = run_dir + "/extract"
    full = plans.sales_extract_backfill(spark, base, out)
    want = sorted((tuple(r) for r in full.collect()), key=repr)
    dates = sorted(d for d in os.listdir(out) if d.startswith("PARTITION_DATE="))
    # As if the first run had stopped before writing these two dates.
    for d in dates[:2]:
        shutil.rmtree(os.path.join(out, d))
    kept_mtime = os.path.getmtime(os.path.join(out, dates[-1]))
    again = plans.sales_extract_backfill(spark, base, out)
    assert sorted((tuple(r) for r in again.collect()), key=repr) == want
    assert os.path.getmtime(os.path.join(out, dates[-1])) == kept_mtime


def test_sample_is_distinct_extract_rows_and_follows_a_given_order(spark):
    base = table_dir("sf0.01")
    extract = plans.sales_extract(spark, base)
    any_ten = plans.sample_sales(spark, base).collect()
    assert len(any_ten) == min(10, extract.count()) and len(set(map(tuple, any_ten))) == len(any_ten)
    assert spark.createDataFrame(any_ten, extract.schema).exceptAll(extract).count() == 0
    order = extract.columns  # a total order, so the first ten are fixed
    ordered = [tuple(r) for r in plans.sample_sales(spark, base, order_by=order).collect()]
    assert ordered == [tuple(r) for r in extract.orderBy(*order).limit(10).collect()]


def test_backfill_takes_in_late_lines_and_drops_lost_dates(spark, run_dir):
    src, base, out = table_dir("sf0.001"), run_dir + "/tables", run_dir + "/out"
    lines = spark.read.parquet(src + "/invoice_lines.parquet")
    days = [r[0] for r in lines.groupBy("partition_date").count().orderBy(F.desc("count"), "partition_date").limit(3).collect()]
    spark.read.parquet(src + "/cipher_keys.parquet").write.parquet(base + "/cipher_keys.parquet")
    some = lines.filter(F.col("partition_date").isin(days))
    early = some.filter((F.col("partition_date") != days[0]) | (F.xxhash64("internal_code", "sku_code") % 2 == 0))
    for stored, left in ((early, days), (some, days), (some.filter(F.col("partition_date") != days[1]), [days[0], days[2]])):
        stored.write.mode("overwrite").parquet(base + "/invoice_lines.parquet")
        got = plans.sales_extract_backfill(spark, base, out)
        assert {r[0] for r in got.select("PARTITION_DATE").distinct().collect()} == set(left)
        for day in left:
            want, part = plans.sales_extract(spark, base, day), got.filter(F.col("PARTITION_DATE") == F.lit(day))
            assert part.exceptAll(want).count() == 0 and want.exceptAll(part).count() == 0
