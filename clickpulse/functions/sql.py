"""Small DuckDB SQL fragments for the DuckDB statements kept beside each job.

They restate, in DuckDB's dialect, the column rules of
:mod:`clickpulse.functions.columns` so that tests can compare a Spark job
with an independent SQL statement over the same Parquet tables.
"""

from __future__ import annotations


def item_sql(url: str = "url") -> str:
    """DuckDB: text after the last '?', whole url without one, null for null."""
    return f"string_split({url}, '?')[-1]"


def day_sql(text: str = "logdate") -> str:
    """DuckDB: strict yyyy-MM-dd reading, null for anything else."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({text} AS DATE) END"
    )


def weekday_sql(text: str = "logdate") -> str:
    """DuckDB: English weekday name of a strict yyyy-MM-dd text date."""
    return f"dayname({day_sql(text)})"
