"""Whole-directory scans from their stored raw replies, and what changed between two of them.

A scan asks for pages of users (resource ``users``) and for each user's memberships
(resource ``memberOf``).  A reply is usable when its status is 2xx and its body
is a JSON object whose ``value`` is an array.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_ops.sources.replies import is_2xx, parse_json_object

PAGE = T.StructType([T.StructField("value", T.ArrayType(T.StringType()))])
ROLE_TYPE = "#microsoft.graph.directoryRole"


def _text_fields(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


USER = _text_fields("id", "userPrincipalName", "displayName", "department", "jobTitle", "accountEnabled")
MEMBERSHIP = _text_fields("@odata.type", "id", "displayName")


def read_replies(replies: DataFrame) -> DataFrame:
    """The replies with ``items``: the JSON texts in the body's ``value``, null when a reply is not usable."""
    return replies.withColumn("items", F.when(is_2xx(F.col("http_status")), parse_json_object(F.col("body"), PAGE)["value"]))


def unusable_replies(read: DataFrame) -> DataFrame:
    """What to fetch again: scan, resource, user and status of each reply that is not usable."""
    return read.where("items is null").select("scan_date", "resource", "user_id", "http_status", "pos")


def directory_scans(read: DataFrame) -> DataFrame:
    """One row per scan and user: profile, ordered ``roles``, and whether a role listing could be read.

    A user on several pages counts as first seen; of several listings, the last usable one counts.
    """
    usable = read.where("items is not null")
    users = (usable.where("resource = 'users'").select("scan_date", "pos", F.posexplode("items").alias("place", "item"))
             .select("scan_date", "pos", "place", F.from_json("item", USER).alias("u")).where("u.id is not null")
             .groupBy("scan_date", F.col("u.id").alias("id")).agg(F.min(F.struct("pos", "place", "u")).alias("first"))
             .select("scan_date", "id", "first.u"))
    listings = (usable.where("resource = 'memberOf'").groupBy(F.col("scan_date").alias("_scan"), F.col("user_id").alias("_user"))
                .agg(F.max(F.struct("pos", "items")).alias("last")))
    members = F.transform("last.items", lambda item: F.from_json(item, MEMBERSHIP))
    held = F.filter(members, lambda m: (m["@odata.type"] == ROLE_TYPE) & m["id"].isNotNull() & m["displayName"].isNotNull())
    roles = F.transform(held, lambda m: F.struct(m["id"].alias("roleId"), m["displayName"].alias("roleName")))
    listed = listings.select("_scan", "_user", roles.alias("_roles"))
    u = F.col("u")
    return users.join(listed, (F.col("scan_date") == F.col("_scan")) & (F.col("id") == F.col("_user")), "left").select(
        "scan_date", "id", *[F.coalesce(u[c], F.lit("")).alias(c) for c in ("userPrincipalName", "displayName")],
        u["department"].alias("department"), u["jobTitle"].alias("jobTitle"),
        F.coalesce(F.lower(u["accountEnabled"]) == "true", F.lit(False)).alias("accountEnabled"),
        F.coalesce("_roles", F.array().cast("array<struct<roleId:string,roleName:string>>")).alias("roles"),
        F.col("_user").isNotNull().alias("roles_complete"))


def _gained(now: Column, before: Column) -> Column:
    """The first entry of each role in ``now`` that ``before`` does not hold."""
    ids = lambda roles: F.transform(roles, lambda r: r["roleId"])
    return F.filter(now, lambda r, i: (F.array_position(ids(now), r["roleId"]) == i + 1) & ~F.array_contains(ids(before), r["roleId"]))


def role_changes(scans: DataFrame, earlier: dt.date, later: dt.date) -> DataFrame:
    """Roles that users gained or lost between two scans.

    A user missing from a scan holds no roles in it.  A user whose roles could not be
    read in one of the scans is left out, since nothing is known about the change.
    """
    both = scans.where(F.col("scan_date").isin(earlier, later)).groupBy("id").agg(
        F.bool_and("roles_complete").alias("complete"),
        *[F.max(F.when(F.col("scan_date") == F.lit(day), F.struct("roles"))).alias(name) for name, day in (("old", earlier), ("new", later))])
    none = F.array().cast("array<struct<roleId:string,roleName:string>>")
    old, new = (F.coalesce(F.col(f"{side}.roles"), none) for side in ("old", "new"))
    labelled = lambda roles, change: F.transform(roles, lambda r: F.struct(r["roleId"].alias("roleId"), r["roleName"].alias("roleName"), F.lit(change).alias("change")))
    changes = F.concat(labelled(_gained(new, old), "granted"), labelled(_gained(old, new), "removed"))
    state = F.when(F.col("old").isNull(), "joined").when(F.col("new").isNull(), "left").otherwise("both")
    return both.where("complete").select(F.col("id").alias("user_id"), state.alias("user_state"), F.explode(changes).alias("c")).select(
        "user_id", "c.roleId", "c.roleName", "c.change", "user_state")
