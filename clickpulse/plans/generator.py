"""Synthetic shop click events, reproducible from a seed and an as-of day.

Every random draw of event ``i`` is ``xxhash64(seed, i, field)``, a pure
function of the row id, so the rows do not depend on how ``spark.range``
is split over tasks or executors, and no shuffle is needed.  Vocabulary
draws index into arrays built from the ``word_lists`` table, a fixed-size
table of generator word lists (a few dozen rows at every scale).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import CART_ACTIONS, EVENT_COLUMNS

# Host of every generated url, and the text that starts every session id.
URL_HOST = "http://www.shopfront.test"
SESSION_PREFIX = "Sess_cs"

# Events fall in [as_of - 182 days, as_of - 10 days), at a whole second.
WINDOW_START_DAYS = 182
WINDOW_END_DAYS = 10

# word_lists names of the four vocabularies the generator draws from.
VOCABULARIES = ["users", "locations", "items", "payment_methods"]

_FIELD = {
    "user": 1,
    "location": 2,
    "action": 3,
    "item": 4,
    "second": 5,
    "millis": 6,
    "payment": 7,
    "session": 8,
}


def vocabularies(word_lists: DataFrame) -> dict[str, list[str]]:
    """The four generator word lists, entries without white space around them, in list order."""
    rows = (
        word_lists.where(F.col("list_name").isin(VOCABULARIES))
        .select("list_name", "pos", F.regexp_replace("entry", r"^\s+|\s+$", "").alias("entry"))
        .orderBy("list_name", "pos")
        .collect()
    )
    out: dict[str, list[str]] = {name: [] for name in VOCABULARIES}
    for r in rows:
        out[r.list_name].append(r.entry)
    missing = [name for name, words in out.items() if not words]
    if missing:
        raise ValueError(f"word lists missing: {missing}")
    return out


def _draw(seed: int, field: str) -> F.Column:
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col("id"), F.lit(_FIELD[field]))
    return F.pmod(h, F.lit(2**62))


def _pick(words: list[str], seed: int, field: str) -> F.Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (F.pmod(_draw(seed, field), F.lit(len(words))) + 1).cast("int"))


def generate_events(
    spark: SparkSession,
    n: int,
    seed: int,
    as_of: dt.date,
    vocab: dict[str, list[str]],
    partitions: int | None = None,
) -> DataFrame:
    """``n`` independent click events with the generator's distributions.

    Shopper, location, item and payment method are uniform over the word
    lists, the action uniform over the four cart actions.  ``logtime`` is
    a uniform second in the event window (UTC, 24-hour clock) plus a
    ``.100``-``.999`` suffix; ``logdate`` its first ten characters.
    Purchases carry a payment method, other actions the text ``NA``.
    """
    if seed is None or as_of is None:
        raise ValueError("seed and as_of are required")
    start = dt.datetime.combine(as_of - dt.timedelta(days=WINDOW_START_DAYS), dt.time(), dt.timezone.utc)
    span = (WINDOW_START_DAYS - WINDOW_END_DAYS) * 86400
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    secs = F.lit(int(start.timestamp())) + F.pmod(_draw(seed, "second"), F.lit(span))
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), (secs / 86400).cast("int"))
    tod = F.pmod(secs, F.lit(86400))

    def two(c: F.Column) -> F.Column:
        return F.lpad(c.cast("string"), 2, "0")

    logtime = F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit(" "),
        two((tod / 3600).cast("int")),
        F.lit(":"),
        two(F.pmod((tod / 60).cast("int"), F.lit(60))),
        F.lit(":"),
        two(F.pmod(tod, F.lit(60))),
        F.lit("."),
        (F.pmod(_draw(seed, "millis"), F.lit(900)) + 100).cast("string"),
    )
    action = _pick(CART_ACTIONS, seed, "action")
    events = ids.select(
        _pick(vocab["users"], seed, "user").alias("userid"),
        F.concat(
            F.lit(SESSION_PREFIX),
            (F.pmod(_draw(seed, "session"), F.lit(1_000_000_000)) + 1_000_000_000).cast("string"),
        ).alias("sessionid"),
        action.alias("action"),
        _pick(vocab["items"], seed, "item").alias("_item"),
        logtime.alias("logtime"),
        _pick(vocab["payment_methods"], seed, "payment").alias("_method"),
        _pick(vocab["locations"], seed, "location").alias("location"),
    )
    return events.select(
        "userid",
        "sessionid",
        "action",
        F.concat(F.lit(URL_HOST + "/"), F.col("action"), F.lit("/item?"), F.col("_item")).alias("url"),
        "logtime",
        F.when(F.col("action") == "purchase", F.col("_method")).otherwise(F.lit("NA")).alias("payment_method"),
        F.substring("logtime", 1, 10).alias("logdate"),
        "location",
    ).select(*EVENT_COLUMNS)
