"""Column expressions shared by the operators.

Every function here returns a ``Column`` built from Spark's own functions, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterpulse.functions import constants as C


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_hour(c: str | Column) -> Column:
    """Floor a timestamp to the whole UTC hour (the session runs in UTC)."""
    return F.date_trunc("hour", col(c))


def hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))


def is_subscribed(topic: str | Column) -> Column:
    """True when the topic is ``linky/sensor/<level>/state`` exactly.

    The level may be empty but holds no slash; matching is case-sensitive and
    anchored at the very end of the text (``\\z``), so a trailing newline or
    slash does not match.
    """
    return F.coalesce(col(topic).rlike(C.SUBSCRIBED_TOPIC_REGEX), F.lit(False))


def topic_to_metric(topic: str | Column) -> Column:
    """Remove every occurrence of the topic prefix and suffix literals.

    The replace is not anchored, so a foreign sensor keeps its own prefix
    (``linky/sensor/hall_temperature``).
    """
    return F.replace(F.replace(col(topic), F.lit(C.TOPIC_PREFIX), F.lit("")),
                     F.lit(C.TOPIC_SUFFIX), F.lit(""))


def trimmed_payload(payload: str | Column) -> Column:
    return F.trim(col(payload), F.lit(C.ASCII_WHITESPACE))


def payload_value(payload: str | Column) -> Column:
    """The payload as a finite double, or NULL when it is not a number.

    Text must be a plain decimal number after trimming ASCII white space:
    optional sign, digits with an optional fraction, optional exponent.
    ``NaN``, ``inf``, empty text and words give NULL, and so does a number
    too large to be finite.
    """
    text = trimmed_payload(payload)
    number = text.try_cast("double")
    return F.when(text.rlike(C.DECIMAL_NUMBER_REGEX) & is_finite(number), number)


def is_finite(x: str | Column) -> Column:
    c = col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(x: str | Column) -> Column:
    """NaN and plus or minus infinity become NULL; other values pass."""
    c = col(x)
    return F.when(is_finite(c), c)


def clip_non_negative(x: str | Column) -> Column:
    """Floor at zero, keeping NULL as NULL (``greatest`` would not)."""
    c = col(x)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def order_part(label: str | Column, index: int) -> Column:
    """One integer of an order label ``SARIMA(p, d, q)x(P, D, Q, s)``.

    ``index`` counts the seven integers of the label from 1.
    """
    return F.regexp_extract(col(label), C.ORDER_LABEL_REGEX, index).try_cast("int")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole hours between two hour-aligned timestamps, as an int."""
    return ((F.unix_micros(col(later)) - F.unix_micros(col(earlier)))
            / F.lit(3_600_000_000)).cast("int")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two timestamps in days, as a double."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(86_400_000_000.0)
