"""Column expressions shared by the operators.  All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Participant key shared by messages, labels, documents and the test index.
PARTICIPANT_KEY = ["dialog_id", "participant_index"]

# A version-4 UUID in 8-4-4-4-12 hex form: version digit 4, RFC 4122 variant
# (8, 9, a or b); letters of either case.
UUID_V4_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}\z"

# Smallest positive double with 1 + e != 1; probabilities are clipped to
# [e, 1 - e] before taking logarithms.
DOUBLE_EPSILON = 2.220446049250313e-16


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is NULL (not an error) when either side is
    constant or there are no rows."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def json_value(text: Column) -> Column:
    """The VARIANT of a text that holds one JSON value and nothing else; NULL otherwise.

    Spark's JSON functions stop after the first value.  A text with more behind it can't be
    both the only element of an array and the only field of an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(listed.isNotNull(), F.try_variant_get(field, "$.value", "variant"))


def is_uuid_v4(c: Column) -> Column:
    return F.coalesce(c.rlike(UUID_V4_PATTERN), F.lit(False))


def latest_value(value: str = "value") -> Column:
    """Value of the row with the largest step, then latest timestamp, then
    largest value: the value of a metric now in force."""
    return F.max_by(F.col(value), F.struct("step", "timestamp", value))


def missing_last(c: Column) -> Column:
    """1 for NULL or NaN, else 0: sorts missing numbers after every number."""
    return F.when(c.isNull() | F.isnan(c), F.lit(1)).otherwise(F.lit(0))


def clip_probability(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(DOUBLE_EPSILON)), F.lit(1.0 - DOUBLE_EPSILON))
