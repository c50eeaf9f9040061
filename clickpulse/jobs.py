"""Runnable jobs: each takes a Spark session and the folder of input tables.

Every function here has the signature ``(spark, data_dir) -> DataFrame``.
It reads the Parquet tables it needs from ``data_dir`` (``click_log``,
``landing_lines``, ``archive_listing``, ``run_log``, ``word_lists``), runs
one job of the library over them, performs the job's side effects (a
published table, a written folder, a checkpointed stream) under fresh
names in the shared scratch folder, and returns the job's result lazily.
Parameters keep their documented defaults; call the library functions
directly to choose others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import activity, approx, baskets, drift, models, paths, periods, positions, quality, rankings, reports, sessions, trends
from clickpulse.plans import archive, corrections, daily, erasure, generator, history, pipeline, runlog
from clickpulse.sources import files, landing
from clickpulse.streaming import carts, ingest, merge
from clickpulse.sources.tables import publish, read_table, scratch_dir, scratch_table, table_glob


def click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded click events."""
    return read_table(spark, data_dir, "click_log")


def _published(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    return publish(report, scratch_table(name), scratch_dir(spark, name))


# --- the six published reports -------------------------------------------


def location_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per location, published as a table and read back."""
    return _published(spark, reports.location_traffic(click_log(spark, data_dir)), "locationwisetraffic")


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per shopper, published as a table and read back."""
    return _published(spark, reports.active_users(click_log(spark, data_dir)), "activeusers")


def item_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per viewed url, published as a table and read back."""
    return _published(spark, reports.item_visits(click_log(spark, data_dir)), "useritemvisit")


def weekday_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per weekday, published as a table and read back."""
    return _published(
        spark, reports.weekday_traffic(click_log(spark, data_dir)), "daywise_traffic_analysis"
    )


def item_cart_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart-action counts per item, published as a table and read back."""
    return _published(
        spark, reports.item_cart_analysis(click_log(spark, data_dir)), "shopping_cart_analysis"
    )


def user_cart_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart-action counts per shopper, published as a table and read back."""
    return _published(
        spark, reports.user_cart_analysis(click_log(spark, data_dir)), "user_cart_analysis"
    )


# --- report variants ------------------------------------------------------


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its item and weekday."""
    return reports.enriched_events(click_log(spark, data_dir))


def item_cart_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewed urls' items beside the other actions' per-url counts."""
    return reports.item_cart_outer(click_log(spark, data_dir))


def item_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per item and cart action."""
    return reports.action_counts(click_log(spark, data_dir), "item")


def user_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per shopper and cart action."""
    return reports.action_counts(click_log(spark, data_dir), "userid")


def url_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per url and cart action, labelled by item."""
    return reports.url_action_counts(click_log(spark, data_dir))


# --- chart data -----------------------------------------------------------


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five shoppers with the most events."""
    return rankings.top_users(click_log(spark, data_dir))


def top_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five weekdays with the most events."""
    return rankings.top_weekdays(click_log(spark, data_dir))


def top_visited_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most visited urls, by item."""
    return rankings.top_visited_items(click_log(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five locations with the most events."""
    return rankings.top_locations(click_log(spark, data_dir))


def top_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items with the most cart activity."""
    return rankings.top_cart_items(click_log(spark, data_dir))


def top_cart_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five shoppers with the most cart activity."""
    return rankings.top_cart_users(click_log(spark, data_dir))


def top_users_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each location, the five most active shoppers."""
    return rankings.top_users_per_location(click_log(spark, data_dir))


def top_items_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each weekday, the three most viewed items."""
    return rankings.top_items_per_weekday(click_log(spark, data_dir))


# --- landed lines: load, quarantine, scans --------------------------------


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed raw JSON lines."""
    return read_table(spark, data_dir, "landing_lines")


def load_click_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-refresh load of all landed lines into a location-partitioned table."""
    return landing.load_click_table(
        landing_lines(spark, data_dir),
        scratch_table("clickstream"),
        scratch_dir(spark, "clickstream"),
        scratch_table("quarantine"),
        scratch_dir(spark, "quarantine"),
    )


def load_click_table_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-refresh load, with four buckets on action in each location."""
    return landing.load_click_table(
        landing_lines(spark, data_dir),
        scratch_table("clickstream_bucketed"),
        scratch_dir(spark, "clickstream_bucketed"),
        scratch_table("quarantine"),
        scratch_dir(spark, "quarantine"),
        buckets=4,
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unloadable landed lines with their reason, written to a table."""
    return landing.quarantine_bad_lines(
        landing_lines(spark, data_dir), scratch_table("quarantine"), scratch_dir(spark, "quarantine")
    )


def read_landing_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed lines read strictly; fails because some lines are malformed."""
    return landing.read_landing_strict(landing_lines(spark, data_dir))


def tolerant_field_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``location`` string of every landed line that has one."""
    return landing.tolerant_field_scan(landing_lines(spark, data_dir), "location")


def raw_location_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per location counted from raw lines, published as a TSV table."""
    counts = (
        landing.tolerant_field_scan(landing_lines(spark, data_dir), "location")
        .groupBy(F.col("value").alias("location"))
        .agg(F.count(F.lit(1)).alias("traffic_count"))
    )
    path = scratch_dir(spark, "locationwisetraffic_tsv")
    files.write_tsv(counts, path)
    table = files.register_tsv(
        spark, scratch_table("locationwisetraffic"), path, "location string, traffic_count bigint"
    )
    # Only JSON strings are counted, so a null read back is the empty location.
    return table.select(F.coalesce("location", F.lit("")).alias("location"), "traffic_count")


def batch_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed batch: keys, their types, their lines, and what is new."""
    return drift.batch_schema_drift(landing_lines(spark, data_dir))


def correct_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location reports by landing day, published in the morning and corrected for late files."""
    reports_by_day = corrections.LocationReports(spark, scratch_dir(spark, "location_reports"))
    lines, deliveries = landing_lines(spark, data_dir), read_table(spark, data_dir, "landing_files")
    reports_by_day.publish(lines, deliveries)
    reports_by_day.correct(lines, deliveries)
    return reports_by_day.read()


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed batch: lines, bad, repeated, odd-key and missing-field lines."""
    return landing.landing_counts(landing_lines(spark, data_dir))


def write_landing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All loaded events written as one landed batch and read back."""
    batch_ts = dt.datetime(2026, 9, 2, 0, 0, tzinfo=dt.timezone.utc)
    folder = files.write_batch(click_log(spark, data_dir), scratch_dir(spark, "landing"), batch_ts)
    label = files.batch_label(batch_ts)
    return files.read_events(spark, folder).select(F.lit(label).alias("batch"), "*")


def partitioned_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a location, written as a location-partitioned JSON tree and read back."""
    events = click_log(spark, data_dir).where(
        F.col("location").isNotNull() & (F.col("location") != "")
    )
    root = scratch_dir(spark, "clickstream_json")
    files.write_partitioned_json(events, root)
    return files.read_partitioned_json(spark, root)


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the shopper report twice under one name and reads it back."""
    events = click_log(spark, data_dir)
    name, path = scratch_table("activeusers"), scratch_dir(spark, "activeusers")
    publish(reports.active_users(events.where(F.lit(False))), name, path)
    return publish(reports.active_users(events), name, path)


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all landed lines and republishes the six reports from that load."""
    warehouse = pipeline.Warehouse(scratch_dir(spark, "warehouse"), scratch_table("daily") + "_")
    return pipeline.refresh_reports(spark, landing_lines(spark, data_dir), warehouse)


# --- data quality -----------------------------------------------------------


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest value per column."""
    return quality.column_profile(click_log(spark, data_dir))


def event_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each basic event rule."""
    return quality.event_rule_violations(click_log(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events occurring more than once, with their copies."""
    return quality.duplicate_events(click_log(spark, data_dir))


def dedup_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events with exact repeats removed, written as a table and read back."""
    deduped = quality.dedup_events(click_log(spark, data_dir))
    return publish(deduped, scratch_table("clickstream_dedup"), scratch_dir(spark, "clickstream_dedup"))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events outside the usual window before 2026-09-02."""
    return quality.late_events(click_log(spark, data_dir))


def item_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item names differing only in case, white space or Unicode form."""
    return quality.item_name_variants(click_log(spark, data_dir))


# --- traffic and activity ---------------------------------------------------


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log day: events, distinct shoppers, purchases."""
    return activity.daily_traffic(click_log(spark, data_dir))


def location_weekday_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per location and weekday."""
    return activity.location_weekday_traffic(click_log(spark, data_dir))


def location_item_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart-action counts per location and item."""
    return activity.location_item_cart(click_log(spark, data_dir))


def item_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per view for each viewed item."""
    return activity.item_conversion_rates(click_log(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of purchases per payment method."""
    return activity.payment_method_mix(click_log(spark, data_dir))


def payment_method_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per location and payment method."""
    return activity.payment_method_by_location(click_log(spark, data_dir))


def user_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper: first and last day, events, active days."""
    return activity.user_first_last_seen(click_log(spark, data_dir))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper and day: events, views, adds, purchases."""
    return activity.user_daily_activity(click_log(spark, data_dir))


def distinct_users_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct shoppers per location."""
    return activity.distinct_users_per_location(click_log(spark, data_dir))


def rolling_7day_location_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and day: events that day and over seven days."""
    return activity.rolling_7day_location_traffic(click_log(spark, data_dir))


def item_funnel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: distinct viewers, adders, buyers and all-three shoppers."""
    return activity.item_funnel_users(click_log(spark, data_dir))


def cart_abandoners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers who added to cart but never bought."""
    return activity.cart_abandoners(click_log(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts and their activity in later weeks."""
    return activity.weekly_cohort_retention(click_log(spark, data_dir))


def location_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: views, adds, purchases and conversion rates."""
    return activity.location_conversion_rates(click_log(spark, data_dir))


def item_removal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carted item: adds, removals and removals per add."""
    return activity.item_removal_rates(click_log(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour of day as written in the log time."""
    return activity.hourly_traffic(click_log(spark, data_dir))


def session_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper: sessions split at 30-minute pauses, and their sizes."""
    return sessions.session_gap_sessions(click_log(spark, data_dir))


def location_traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with far more or fewer events at a location than in the four weeks before."""
    return trends.location_traffic_alerts(click_log(spark, data_dir))


def days_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: buyers and the days from first view to purchase."""
    return trends.days_to_purchase(click_log(spark, data_dir))


def ranked_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shopper, item visit and weekday reports, published in order with positions."""
    prefix, root = scratch_table("ranked"), scratch_dir(spark, "ranked")
    return positions.ranked_reports(
        click_log(spark, data_dir), lambda rows, report: publish(rows, f"{prefix}_{report}", f"{root}/{report}")
    )


def sql_period_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six reports of every month, asked for by SQL functions over spans of days."""
    prefix = scratch_table("period") + "_"
    periods.register_reports(click_log(spark, data_dir), scratch_dir(spark, "daily_counts"), prefix)
    return periods.monthly_reports(spark, prefix)


# --- estimates and samples --------------------------------------------------


def approx_distinct_users_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct shoppers per location."""
    return approx.approx_distinct_users_per_location(click_log(spark, data_dir))


def approx_distinct_sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct session ids per log day."""
    return approx.approx_distinct_sessions_per_day(click_log(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with at least one percent of all views."""
    return approx.approx_top_items(click_log(spark, data_dir))


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of events per shopper."""
    return approx.approx_user_activity_quantiles(click_log(spark, data_dir))


def sample_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent uniform sample of events."""
    return approx.sample_click_log(click_log(spark, data_dir))


def stratified_location_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About a thousand events per location."""
    return approx.stratified_location_sample(click_log(spark, data_dir))


# --- the daily job's run logs -----------------------------------------------


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job's log lines."""
    return read_table(spark, data_dir, "run_log")


def run_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and step: start, end, seconds, success."""
    return runlog.run_step_durations(run_log(spark, data_dir))


def step_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step: attempts, failures, failure rate."""
    return runlog.step_failure_rates(run_log(spark, data_dir))


def resume_failed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per runner: the step its next run starts from."""
    return runlog.resume_failed_run(run_log(spark, data_dir))


# --- archive lifecycle ------------------------------------------------------

AS_OF = dt.date(2026, 9, 2)


def _fresh_archive(spark: SparkSession) -> archive.Archive:
    name = scratch_table("archive")
    return archive.open_archive(spark, name, scratch_dir(spark, name))


def archive_landing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line kept raw under its landing day and batch."""
    return archive.archive_batches(landing_lines(spark, data_dir), _fresh_archive(spark))


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed lines archived raw, then packed per landing day."""
    store = _fresh_archive(spark)
    archive.archive_batches(landing_lines(spark, data_dir), store)
    return archive.compact_archive(spark, store)


def expire_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed archive entries flagged for deletion as of 2026-09-02."""
    return archive.expire_archives(read_table(spark, data_dir, "archive_listing"), AS_OF)


def delete_expired_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed days past their retention deleted from an archive of all landed lines.

    The earliest and the latest day are still unpacked; the latest is today.
    """
    store, lines = _fresh_archive(spark), landing_lines(spark, data_dir)
    day = archive.landing_day("batch")
    first, last = lines.agg(F.min(day), F.max(day)).first()
    archive.archive_batches(lines.where(~day.isin(first, last)), store)
    archive.compact_archive(spark, store)
    archive.archive_batches(lines.where(day.isin(first, last)), store)
    return archive.delete_expired_archives(spark, store, last)


def archive_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly upkeep over the listed archives and the landed lines."""
    store = _fresh_archive(spark)
    archive.archive_batches(landing_lines(spark, data_dir), store)
    listing = read_table(spark, data_dir, "archive_listing")
    return archive.archive_maintenance(spark, store, listing, AS_OF)


def backfill_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six daily reports of every landing day, rebuilt from the landed lines."""
    return history.backfill_report_history(landing_lines(spark, data_dir), scratch_dir(spark, "report_history"))


def erase_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed shoppers erased from a click table and an archive of all landed lines."""
    names = read_table(spark, data_dir, "word_lists").where("list_name = 'users'")
    # A fixed vocabulary of a few names.
    asked = names.select(F.regexp_replace("entry", r"^\s+|\s+$", "").alias("userid")).where("userid != ''").distinct()
    store = _fresh_archive(spark)
    archive.archive_batches(landing_lines(spark, data_dir), store)
    clicks = f"{store.database}.clicks"
    erasure.click_table_by_month(click_log(spark, data_dir), clicks)
    return erasure.erase_shoppers(spark, [r.userid for r in asked.collect()], clicks, store)


# --- generation -------------------------------------------------------------


def generate_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many generated events as the click log holds, seed 42, as of 2026-09-02."""
    vocab = generator.vocabularies(read_table(spark, data_dir, "word_lists"))
    n = click_log(spark, data_dir).count()
    return generator.generate_events(spark, n, seed=42, as_of=AS_OF, vocab=vocab)


# --- streaming and merges -----------------------------------------------------


def _stream_of_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.landing_stream(spark, table_glob(data_dir, "landing_lines"), base_path=data_dir)


def ingest_landing_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines streamed into the fact table exactly once."""
    return ingest.ingest_landing(
        spark,
        _stream_of_landing_lines(spark, data_dir),
        scratch_dir(spark, "ingest_checkpoint"),
        scratch_dir(spark, "clickstream_stream"),
        scratch_dir(spark, "quarantine_stream"),
    )


def streaming_location_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location counts kept current over the landed-line stream."""
    return ingest.location_traffic_stream(
        spark, _stream_of_landing_lines(spark, data_dir), scratch_dir(spark, "loc_ckpt"), scratch_dir(spark, "loc")
    )


def streaming_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-shopper counts kept current over the landed-line stream."""
    return ingest.active_users_stream(
        spark, _stream_of_landing_lines(spark, data_dir), scratch_dir(spark, "users_ckpt"), scratch_dir(spark, "users")
    )


def streaming_item_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item cart report kept current over the landed-line stream."""
    return ingest.item_cart_stream(
        spark, _stream_of_landing_lines(spark, data_dir), scratch_dir(spark, "cart_ckpt"), scratch_dir(spark, "cart")
    )


def streaming_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines without re-landed copies inside a batch."""
    return ingest.dedup_lines_stream(
        spark, _stream_of_landing_lines(spark, data_dir), scratch_dir(spark, "dedup_ckpt"), scratch_dir(spark, "dedup")
    )


def merge_item_cart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item cart counts merged batch by batch from the landed-line stream."""
    store = scratch_dir(spark, "item_cart_store")
    merge.merge_stream(
        spark, _stream_of_landing_lines(spark, data_dir), scratch_dir(spark, "merge_ckpt"), store,
        merge.merge_item_cart_counts,
    )
    return merge.read_item_cart_counts(spark, store)


def upsert_user_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-shopper last day and locations, upserted batch by batch."""
    store = scratch_dir(spark, "last_seen_store")
    merge.merge_stream(
        spark, _stream_of_landing_lines(spark, data_dir), scratch_dir(spark, "upsert_ckpt"), store,
        merge.upsert_user_last_seen,
    )
    return merge.read_user_last_seen(spark, store)


def idle_cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers who left goods in their cart for a day, from the stream of timed clicks."""
    reminders = carts.CartReminders(spark, scratch_dir(spark, "cart_reminders"))
    reminders.follow(carts.click_stream(spark, table_glob(data_dir, "timed_clicks"), base_path=data_dir))
    return reminders.reminders()


# --- paths --------------------------------------------------------------------


def item_view_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where shoppers go from each viewed item within a session."""
    return paths.item_view_paths(read_table(spark, data_dir, "timed_clicks"))


# --- baskets ----------------------------------------------------------------


def frequent_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pairs carted or bought by at least one percent of shoppers."""
    return baskets.frequent_item_pairs(click_log(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item sets of any size carted or bought by at least one percent of shoppers."""
    return baskets.frequent_itemsets(click_log(spark, data_dir))


def item_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart association rules with confidence at least 0.3."""
    return baskets.item_association_rules(click_log(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the five items most alike by their viewers."""
    return baskets.item_similarity(click_log(spark, data_dir))


# --- shopper models -----------------------------------------------------------


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers in four k-means segments by their mix of cart actions."""
    segments, _ = models.user_segments(click_log(spark, data_dir))
    return segments


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper, five unbought items ranked by an implicit-feedback ALS model."""
    return models.item_recommendations(click_log(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper, the chance to buy from a model fit on earlier shoppers."""
    scores, _ = models.purchase_propensity(click_log(spark, data_dir))
    return scores


# --- the daily job --------------------------------------------------------------


def daily_click_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven-step daily job in a fresh workspace; one row per step run."""
    name = scratch_table("daily_run")
    workspace = scratch_dir(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{workspace}/db'")
    lines = landing_lines(spark, data_dir)
    run = daily.DailyRun(
        spark=spark,
        workspace=workspace,
        runner="runner-local",
        word_lists=read_table(spark, data_dir, "word_lists"),
        landed=lines,
        as_of=AS_OF,
        seed=42,
        events_per_batch=lines.count(),
        database=name,
    )
    return run.run()
