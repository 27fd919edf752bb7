"""Masking of recorded check attributes before they reach any report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attribute keys whose values are secrets and are replaced completely.
SECRET_KEYS = ("idToken", "refreshToken", "apiKey", "password")
SECRET_MASK = "********"
# Sampled object content is shortened to this many characters plus '...'.
CONTENT_KEY = "content"
CONTENT_LIMIT = 100


def mask_attributes(attrs: Column) -> Column:
    """Hide secret values and shorten long sampled content in a map column."""
    return F.transform_values(
        attrs,
        lambda k, v: F.when(k.isin(*SECRET_KEYS), F.lit(SECRET_MASK))
        .when((k == CONTENT_KEY) & (F.length(v) > CONTENT_LIMIT),
              F.concat(F.substring(v, 1, CONTENT_LIMIT), F.lit("...")))
        .otherwise(v))
