"""Retail back-office analytics on Spark.

Four families of jobs, each a chain of DataFrame transformations built from
built-in Spark expressions:

* orders    - reconcile requested order ids with stored order and payment
              replies (latest reply per key, JSON parsing, local dates).
* sales     - decrypt and de-duplicate one partition (or all partitions) of a
              sales view whose customer columns are AES-256-GCM ciphertext.
* directory - resolve a list of users against a directory, build the
              user-by-role matrix and whole-directory role statistics.
* audit     - classify recorded storage access checks, gate dependent checks
              on sign-in, and roll them up into per-run risk reports.

Nothing here calls a remote service: every remote reply the jobs need is
read from a stored table.
"""

__version__ = "0.1.0"
