"""Scalar expressions over click events.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
own functions, so it stays inside whole-stage code generation.  Text is
always compared byte for byte: nothing is trimmed, case-folded or
Unicode-normalised unless a function says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight columns of a loaded click event, in table order (location last,
# because the fact table is partitioned on it).
EVENT_COLUMNS = [
    "userid",
    "sessionid",
    "action",
    "url",
    "logtime",
    "payment_method",
    "logdate",
    "location",
]

# The four shop actions the cart reports count, spelled exactly so.
CART_ACTIONS = ["view", "addtocart", "removefromcart", "purchase"]

# Day layout of logdate and of every date-valued column read from text.
DAY_PATTERN = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def item_of(url: str | Column = "url") -> Column:
    """The item a url names: its text after the last ``?``.

    A url without ``?`` is its own item; one ending in ``?`` names the empty
    item; a null url gives null.  Nothing is decoded, so spaces and quotes
    survive (``parse_url`` would reject the unescaped spaces).
    """
    return F.substring_index(_col(url), "?", -1)


def parse_day(text: str | Column = "logdate") -> Column:
    """Read text as a ``yyyy-MM-dd`` calendar date; null when it is not one.

    The parse is strict: other layouts, trailing text and impossible dates
    such as 2026-02-30 give null instead of failing the job.
    """
    return F.try_to_date(_col(text), DAY_PATTERN)


def weekday_of(logdate: str | Column = "logdate") -> Column:
    """English weekday name (``Monday`` .. ``Sunday``) of a text date."""
    return F.date_format(parse_day(logdate), "EEEE")


def action_count(action: str, name: str | None = None) -> Column:
    """Count of rows whose action is exactly ``action`` (as a bigint)."""
    return F.count_if(F.col("action") == F.lit(action)).alias(name or f"{action}_count")


def cart_counts() -> list[Column]:
    """The four per-action counts of the cart reports, in report order."""
    return [action_count(a) for a in CART_ACTIONS]


def all_cart_actions_present() -> Column:
    """True when each of the four cart counts of a row is at least one."""
    return F.least(*[F.col(f"{a}_count") for a in CART_ACTIONS]) > 0
