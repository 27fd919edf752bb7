"""Line numbering of text read back from files split into many blocks."""

import os

from retail_ops.sources.text import number_lines


def test_lines_are_numbered_in_file_order_across_blocks(spark, run_dir):
    lines = [f"line {i:05d} " + "x" * (i % 37) for i in range(3000)]
    with open(os.path.join(run_dir, "a.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines[:2000]) + "\n")
    with open(os.path.join(run_dir, "b.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines[2000:]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        got = number_lines(spark, run_dir)
        assert got.rdd.getNumPartitions() > 10
        rows = sorted((r["line_no"], r["text"]) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert rows == [(i + 1, t) for i, t in enumerate(lines)]
