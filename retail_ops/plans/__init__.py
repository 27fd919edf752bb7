"""Jobs over a folder of stored tables: each takes ``(spark, base_dir)``.

``base_dir`` holds one Parquet table per source (``<name>.parquet``, a file
or a folder).  Every job reads whole tables; none caps rows.
"""
