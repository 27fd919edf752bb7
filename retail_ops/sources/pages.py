"""Stored list pages of a directory API: ``{"value": [item, ...]}`` JSON bodies.

A directory scan is stored as one row per fetched page, ``(page_no, body)``
(and ``user_id`` for membership listings).  These readers unpack the
``value`` arrays into one row per item with a ``pos`` that follows page
order, then item order, numbered without ordering all items in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_ops.operators.ranking import running_total
from retail_ops.session import work_root

USER_ITEM = T.StructType([T.StructField(n, T.StringType()) for n in
                          ("id", "userPrincipalName", "displayName", "department", "jobTitle")]
                         + [T.StructField("accountEnabled", T.BooleanType()),
                            T.StructField("mail", T.StringType())])
ROLE_ITEM = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "displayName", "description")])
MEMBER_ITEM = T.StructType([T.StructField("@odata.type", T.StringType())]
                           + [T.StructField(n, T.StringType()) for n in ("id", "displayName", "description")])


def unpack_pages(pages: DataFrame, item: T.StructType, group: tuple[str, ...] = ()) -> DataFrame:
    """One row per item of the pages' ``value`` arrays, with a consecutive ``pos`` from 0.

    ``pos`` counts over all pages in ``(*group, page_no, index)`` order.  Each page's
    first ``pos`` comes from a running sum over per-page item counts, a
    table with one row per page.
    """
    schema = T.StructType([T.StructField("value", T.ArrayType(item))])
    items = pages.select(*group, "page_no",
                         F.posexplode(F.from_json("body", schema)["value"]).alias("_i", "_item"))
    counts = items.groupBy(*group, "page_no").agg(F.count(F.lit(1)).alias("_n"))
    work_root(pages.sparkSession)  # checkpoints go to the shared folder
    counts = running_total(counts, [], [F.col(c) for c in (*group, "page_no")], F.col("_n"), "_start")
    out = items.join(counts.drop("_n"), [*group, "page_no"])
    return out.select(*group, (F.col("_start") + F.col("_i")).cast("long").alias("pos"),
                      *[F.col("_item")[f.name].alias(f.name) for f in item.fields])


def users_from_pages(pages: DataFrame) -> DataFrame:
    """Directory users ``(pos, id, userPrincipalName, ...)`` from stored user pages."""
    return unpack_pages(pages, USER_ITEM)


def roles_from_pages(pages: DataFrame) -> DataFrame:
    """The role catalogue ``(pos, id, displayName, description)`` from stored role pages."""
    return unpack_pages(pages, ROLE_ITEM)


def memberships_from_pages(pages: DataFrame) -> DataFrame:
    """Memberships ``(user_id, pos, member_type, id, displayName, description)`` from member pages.

    ``member_type`` is the last dotted part of the item's ``@odata.type``
    (``#x.y.directoryRole`` gives ``directoryRole``).
    """
    df = unpack_pages(pages, MEMBER_ITEM, ("user_id",))
    kind = F.regexp_extract(F.col("`@odata.type`"), r"([^.#]+)$", 1)
    return df.select("user_id", "pos", kind.alias("member_type"), "id", "displayName", "description")
