"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(time: ColumnOrName) -> Column:
    """Calendar date of a UTC wall-clock timestamp.

    ``event_time`` is stored without a zone, so the date is taken as written and the
    session time zone has no effect.
    """
    return F.to_date(_col(time))


def weekday_name(time: ColumnOrName) -> Column:
    """Full English weekday name ('Monday' .. 'Sunday') of the event's calendar date.

    The name is looked up from ``dayofweek`` rather than formatted, so neither the
    session time zone nor the JVM locale can change it.
    """
    day = F.dayofweek(event_date(time))  # 1 = Sunday .. 7 = Saturday
    names = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    expr = F.when(day == 1, names[0])
    for number, name in enumerate(names[1:], start=2):
        expr = expr.when(day == number, name)
    return expr


def hour_start(time: ColumnOrName) -> Column:
    """Start of the UTC hour an event falls in, as a timestamp without zone."""
    return F.window(_col(time), "1 hour").start


def hour_number(time: ColumnOrName) -> Column:
    """Whole UTC hours from the start of 1970 to an event, as a number to group and join by."""
    return F.unix_date(event_date(time)) * F.lit(24) + F.hour(_col(time))


def hours(count: int | Column) -> Column:
    """So many hours as an interval, to be added to a timestamp."""
    return F.make_dt_interval(F.lit(0), F.lit(count))


# A price as written: optional sign, digits with an optional fraction (or a bare
# fraction), nothing else; no spaces, exponents or thousands separators.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def price_to_number(text: ColumnOrName, price_type: str = "decimal(18,2)") -> Column:
    """Price text to ``price_type``, places beyond it rounded half up.

    NULL when the text is not a plain decimal number (``free``, ``N/A``, ``1,299.00``,
    blanks) or does not fit.
    """
    c = _col(text)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(price_type))


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole * 100`` as double, dividing first; NULL when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def rounded_ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b`` for non-negative counts, to two places with exact halves rounded up.

    Computed in integers as ``floor((200a + b) / 2b) / 100`` so that engines that round
    binary fractions differently still agree; NULL when ``b`` is 0.
    """
    a, b = _col(a).cast("long"), _col(b).cast("long")
    scaled = a * F.lit(200) + b
    hundredths = F.when(b > 0, F.call_function("div", scaled, b * F.lit(2)))
    return hundredths.cast("double") / F.lit(100.0)


def revenue(price: ColumnOrName) -> Column:
    """Exact sum of non-NULL prices, as double; NULL when the group has none."""
    return F.sum(_col(price)).cast("double")


def utc_instant(time: ColumnOrName) -> Column:
    """A UTC wall-clock timestamp without zone as the instant it names (``TIMESTAMP``).

    Built from its parts with the zone given explicitly, so the session time zone has
    no effect; event-time watermarks need this type.
    """
    c = _col(time)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
    )


def utc_wall_clock(instant: ColumnOrName) -> Column:
    """An instant (``TIMESTAMP``) as its UTC wall-clock time without zone.

    The epoch plus the instant's microseconds; no session time zone is involved.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (F.unix_micros(_col(instant)) / F.lit(1_000_000)).cast("decimal(18,6)")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
