"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The market the single-market reports are about, compared exactly: other
# spellings such as 'united kingdom' or a trailing space are other markets.
HOME_MARKET = "United Kingdom"

# Value segments named from the overall 0-9 RFM score.
LOW_VALUE = "Low-Value"
MID_VALUE = "Mid-Value"
HIGH_VALUE = "High-Value"
SEGMENT_LEVELS = (HIGH_VALUE, LOW_VALUE, MID_VALUE)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(ts: str | Column = "invoice_ts") -> Column:
    """Month key ``100 * year + month`` as an int."""
    t = col(ts)
    return (F.year(t) * 100 + F.month(t)).cast("int")


def line_revenue(quantity: str | Column = "quantity",
                 unit_price: str | Column = "unit_price") -> Column:
    """Revenue of one line, ``quantity * unit_price`` as a double."""
    return col(quantity).cast("double") * col(unit_price).cast("double")


def _second_of_day(t: Column) -> Column:
    return (F.hour(t) * 3600 + F.minute(t) * 60).cast("decimal(12,6)") + \
        F.extract(F.lit("SECOND"), t).cast("decimal(12,6)")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down, as a bigint.

    23:00 to 01:00 on the next day is 0 days.  Computed on the zone-less
    values themselves (calendar days plus the difference in time of day), so
    the session time zone and its daylight-saving changes play no part.
    """
    a, b = col(start), col(end)
    seconds = (F.datediff(F.to_date(b), F.to_date(a)).cast("decimal(20,6)") * 86400
               + _second_of_day(b) - _second_of_day(a))
    return F.floor(seconds / F.lit(86400)).cast("bigint")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def ts_literal(value: str) -> Column:
    """A zone-less timestamp literal such as ``'2011-03-01'`` (midnight)."""
    return F.lit(value).cast("timestamp_ntz")


def ts_value(value: datetime | None) -> Column:
    """A zone-less timestamp read from a table, as a literal; no time zone has a say in it."""
    return F.lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_window(ts: str | Column, start: str, end: str) -> Column:
    """Half-open time window ``start <= ts < end``."""
    t = col(ts)
    return (t >= ts_literal(start)) & (t < ts_literal(end))


def is_market(market: str = HOME_MARKET, country: str | Column = "country") -> Column:
    """Exact market match; case and spaces count."""
    return col(country) == F.lit(market)


def known_customer(customer: str | Column = "customer_id") -> Column:
    return col(customer).isNotNull()


def segment_label(score: str | Column = "overall_score",
                  cuts: Sequence[int] = (2, 4)) -> Column:
    """'Low-Value' up to ``cuts[0]``, 'Mid-Value' up to ``cuts[1]``, else 'High-Value'."""
    s = col(score)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s <= cuts[0], F.lit(LOW_VALUE))
            .when(s <= cuts[1], F.lit(MID_VALUE))
            .otherwise(F.lit(HIGH_VALUE)))


def gap_class(days: str | Column, cuts: Sequence[int] = (20, 50),
              returned: Column | None = None) -> Column:
    """Class 2 for a gap of at most ``cuts[0]`` days, 1 up to ``cuts[1]``, else 0.

    When ``returned`` is given, customers who did not return are class 0
    whatever their placeholder gap is.
    """
    d = col(days)
    cls = F.when(d <= cuts[0], 2).when(d <= cuts[1], 1).otherwise(0)
    if returned is not None:
        cls = F.when(returned, cls).otherwise(0)
    return cls.cast("int")


def bin_start(value: str | Column, width: float) -> Column:
    """Lower edge of the fixed-width bin holding ``value``: ``width * floor(value / width)``."""
    v = col(value)
    return F.floor(v / F.lit(width)) * F.lit(width)


def is_cancellation(invoice_no: str | Column = "invoice_no") -> Column:
    """Cancellation and return invoices carry the prefix 'C' (upper case)."""
    return col(invoice_no).startswith("C")
