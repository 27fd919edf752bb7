"""Secrets in texts, with the scattered parts of a credential linked together.

Three patterns find assigned secrets, access-key ids and long hexadecimal
strings; these always count.  A credential often has more parts: the name or id
that it belongs to, the secret itself, and the endpoint that it opens.  Taken
alone, such a part is weak evidence: a long random-looking token, a client id,
a service address.  A weak part is reported only when a part of another role
lies within ``SCOPE`` code points of it, found by an interval join on the
stretch of text that both lie in.

Everything is built from DataFrame operations.  A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_ops.llm import spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "identifier", "token", "endpoint")

KEYWORD = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
ASSIGN = KEYWORD + r"[A-Za-z0-9+/_.=-]+"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

IDENTIFIER = r"(?<![A-Za-z0-9_])(?i:user(?:name)?|login|client_?id|account_?id|access_?key_?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,}"
TOKEN = r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=.-])"
ENDPOINT = r"(?<![A-Za-z])(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|ftp|s3)://[^\x20\x09-\x0D\"'<>]+"

SCOPE = 200


def _role(kind: Column) -> Column:
    return F.when(kind.isin("access", "identifier"), "identity").when(kind == "endpoint", "endpoint").otherwise("secret")


def base_spans(text: Column) -> Column:
    """What the three patterns find, by start and then by kind."""
    long_enough = lambda v: F.length(F.regexp_replace(v, "^" + KEYWORD, "")) >= 12
    return spans.by_start(F.concat(spans.find(text, "assign", ASSIGN, long_enough),
                                   spans.find(text, "access", ACCESS), spans.find(text, "hex", HEX)), BASE_KINDS)


def weak_spans(text: Column, base: Column) -> Column:
    """Parts that need another part beside them: client ids, random-looking tokens and endpoints, off the base spans."""
    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[A-Z]") & v.rlike("[a-z]")
    found = F.concat(spans.find(text, "identifier", IDENTIFIER), spans.find(text, "token", TOKEN, mixed),
                     spans.find(text, "endpoint", ENDPOINT))
    return F.filter(found, lambda s: ~spans.overlaps(s, base))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``base_spans`` and ``all_spans``, both by start and then by kind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = (docs.select("doc_id", text.alias("text"), F.monotonically_increasing_id().alias("row"))
             .withColumn("base_spans", base_spans(F.col("text")))
             .select("row", "doc_id", "base_spans", weak_spans(F.col("text"), F.col("base_spans")).alias("weak"))
             .checkpoint())
    parts = (found.where(F.size("weak") > 0)
             .select("row", F.explode(F.concat(
                 F.transform("base_spans", lambda s: F.struct(s.alias("span"), F.lit(False).alias("weak"))),
                 F.transform("weak", lambda s: F.struct(s.alias("span"), F.lit(True).alias("weak"))))).alias("part"))
             .select("row", "part.span", "part.weak", _role(F.col("part.span.kind")).alias("role")))
    stretch = lambda at: F.floor(at / SCOPE)
    # a weak part looks into every stretch that its scope touches; any other part lies in the stretches it covers
    looks = parts.where("weak").select("row", "span", "role", F.explode(F.sequence(
        stretch(F.greatest(F.col("span.start") - SCOPE, F.lit(0))), stretch(F.col("span.end") + SCOPE))).alias("stretch"))
    lies = parts.select("row", F.col("role").alias("other_role"), F.col("span.start").alias("other_start"), F.col("span.end").alias("other_end"),
                        F.explode(F.sequence(stretch(F.col("span.start")), stretch(F.col("span.end")))).alias("stretch"))
    linked = (looks.join(lies, ["row", "stretch"])
              .where((F.col("role") != F.col("other_role")) & (F.col("other_start") <= F.col("span.end") + SCOPE)
                     & (F.col("other_end") >= F.col("span.start") - SCOPE))
              .groupBy("row").agg(F.collect_set("span").alias("linked")))
    none = F.array().cast(f"array<{spans.SPAN}>")
    return found.join(linked, "row", "left").select(
        "doc_id", "base_spans", spans.by_start(F.concat("base_spans", F.coalesce("linked", none)), KINDS).alias("all_spans"))
