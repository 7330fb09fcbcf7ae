"""Strict JSON validity as a column expression.

Spark's ``try_parse_json`` ignores text after the first document, so ``{"a":1} x``
parses. Inside an array and inside an object such text is an error in at least one of
the two, and so is an empty document.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def json_is_valid(c: Column) -> Column:
    """True when the text is exactly one well-formed JSON document (white
    space around it allowed); NULL for NULL.

    An object may repeat a key; its last value counts. The session setting for
    this is switched on here, as parsing would reject such objects otherwise.
    """
    if session := SparkSession.getActiveSession():
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    in_array = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    return F.when(c.isNotNull(), in_array.isNotNull() & in_object.isNotNull())
