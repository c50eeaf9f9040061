"""The daily refresh: load the landed lines, then rebuild the six reports.

Every report is computed from the freshly loaded fact table, never from
an earlier load, and each replaces its published table wholly.  Any
failing step raises, so a partial refresh is never reported as success.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import reports
from clickpulse.sources.landing import load_click_table
from clickpulse.sources.tables import publish

# The six published reports, by table name, with the report that fills it
# and the column(s) whose sum is its event total.
REPORTS = {
    "location_traffic": (reports.location_traffic, ["traffic_count"]),
    "active_users": (reports.active_users, ["count"]),
    "item_visits": (reports.item_visits, ["count"]),
    "weekday_traffic": (reports.weekday_traffic, ["count"]),
    "item_cart_analysis": (
        reports.item_cart_analysis,
        ["view_count", "addtocart_count", "removefromcart_count", "purchase_count"],
    ),
    "user_cart_analysis": (
        reports.user_cart_analysis,
        ["view_count", "addtocart_count", "removefromcart_count", "purchase_count"],
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """Where a refresh writes: a folder for table files and a name prefix."""

    root: str
    prefix: str = ""

    def name(self, table: str) -> str:
        return f"{self.prefix}{table}"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.prefix}{table}"


def publish_reports(events: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publishes the six reports over ``events``; returns them read back.

    The six jobs are independent, so they are submitted together and Spark
    runs their tasks side by side; the first failure is raised.
    """

    def one(name: str) -> DataFrame:
        build, _ = REPORTS[name]
        return publish(build(events), warehouse.name(name), warehouse.path(name))

    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        futures = {name: pool.submit(one, name) for name in REPORTS}
        return {name: f.result() for name, f in futures.items()}


def report_summary(published: dict[str, DataFrame]) -> DataFrame:
    """One row per published report: its name, rows and event total."""
    parts = []
    for name, df in published.items():
        total = sum((F.col(c) for c in REPORTS[name][1]), F.lit(0))
        parts.append(
            df.agg(
                F.lit(name).alias("report"),
                F.count(F.lit(1)).alias("row_count"),
                F.coalesce(F.sum(total), F.lit(0)).cast("bigint").alias("events"),
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def refresh_reports(spark: SparkSession, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Loads ``lines`` into the fact table, then republishes the six reports."""
    fact = load_click_table(
        lines,
        warehouse.name("click_fact"),
        warehouse.path("click_fact"),
        warehouse.name("quarantine"),
        warehouse.path("quarantine"),
    )
    return report_summary(publish_reports(fact, warehouse))
