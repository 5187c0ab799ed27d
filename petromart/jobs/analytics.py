"""Analytics jobs over the facts and the staged feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petromart.jobs.common import read
from petromart.operators.validation import classify_incidents, classify_readings
from petromart.plans import downtime, incidents, production, staging, wells


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "fact_production_hourly")[0]


def _incidents(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "fact_downtime_events")[0]


def _classified_readings(spark: SparkSession, folder: str) -> DataFrame:
    stg, da, dd = read(spark, folder, "stg_production_hourly", "dim_asset", "dim_date")
    return classify_readings(stg, da, dd)


# ------------------------------------------------------------- production

def water_cut_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily water cut per asset: water as a share of total liquid."""
    return production.water_cut_daily(_fact(spark, folder))


def gas_oil_ratio_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily gas-oil ratio per asset in standard cubic feet per barrel."""
    return production.gas_oil_ratio_daily(_fact(spark, folder))


def rolling_7day_oil(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-calendar-day oil per asset for each producing day."""
    return production.rolling_7day_oil(_fact(spark, folder))


def hourly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset-day: readings, clock hours covered and missing, first and last reading."""
    return production.hourly_coverage(_fact(spark, folder))


def source_system_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's readings coming from each source system."""
    return production.source_system_mix(_fact(spark, folder))


def field_daily_production(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volumes per field, rolled up from hourly readings through each asset."""
    fact, da, df = read(spark, folder, "fact_production_hourly", "dim_asset", "dim_field")
    return production.field_daily_production(fact, da, df)


def operator_monthly_production(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volumes and reporting asset count per operator."""
    fact, da, df = read(spark, folder, "fact_production_hourly", "dim_asset", "dim_field")
    return production.operator_monthly_production(fact, da, df)


def inactive_assets_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Production recorded against assets whose master status is INACTIVE."""
    fact, da = read(spark, folder, "fact_production_hourly", "dim_asset")
    return production.inactive_assets_reporting(fact, da)


def readings_before_start(spark: SparkSession, folder: str) -> DataFrame:
    """Readings dated before their asset's recorded start date."""
    fact, da = read(spark, folder, "fact_production_hourly", "dim_asset")
    return production.readings_before_start(fact, da)


def reading_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose oil lies more than three standard deviations from the asset's mean."""
    return production.reading_outliers(_fact(spark, folder))


def decline_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential decline fitted to each well's daily oil (initial rate, daily decline, fit quality)."""
    fact, da = read(spark, folder, "fact_production_hourly", "dim_asset")
    return production.decline_curve_fit(fact, da)


def approx_distinct_reporting_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of distinct assets reporting each day, with exact reading counts."""
    return staging.approx_distinct_reporting_assets(_fact(spark, folder))


# --------------------------------------------------------------- downtime

def downtime_split_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Downtime per asset and calendar day with incidents split at midnight."""
    return downtime.downtime_split_by_day(_incidents(spark, folder))


def overlapping_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of incidents of one asset whose time intervals overlap."""
    return downtime.overlapping_incidents(_incidents(spark, folder))


def outage_chain_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping or touching incidents of an asset merged into continuous outages."""
    return downtime.outage_chain_merge(_incidents(spark, folder))


def mtbf_mttr_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Unplanned failures per asset with mean time to repair and mean time between failures."""
    return downtime.mtbf_mttr_by_asset(_incidents(spark, folder))


def planned_vs_unplanned_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly incidents and hours per asset type, planned against unplanned."""
    fact, da = read(spark, folder, "fact_downtime_events", "dim_asset")
    return downtime.planned_vs_unplanned_monthly(fact, da)


def top_downtime_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The five assets with the most downtime hours in each field."""
    fact, da = read(spark, folder, "fact_downtime_events", "dim_asset")
    return downtime.top_downtime_assets(fact, da)


def downtime_without_production(spark: SparkSession, folder: str) -> DataFrame:
    """Asset-days with downtime but no production reading (left out of the KPI table)."""
    fd, fp = read(spark, folder, "fact_downtime_events", "fact_production_hourly")
    return downtime.downtime_without_production(fd, fp)


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile incident hours per reason code."""
    return downtime.approx_duration_quantiles(_incidents(spark, folder))


# ---------------------------------------------------------------- staging

def duplicate_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Staged readings sent more than once with identical content."""
    return staging.duplicate_resends(read(spark, folder, "stg_production_hourly")[0])


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days of otherwise valid staged readings that have no calendar row."""
    return staging.calendar_gaps(_classified_readings(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected staged rows per loader, reason and arrival day."""
    sp, sd, da, dd = read(spark, folder, "stg_production_hourly", "stg_downtime_events", "dim_asset", "dim_date")
    return staging.reject_summary(classify_readings(sp, da, dd), classify_incidents(sd, da))


def duplicate_reading_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys shared by several valid staged readings: the winning load and how many versions differ."""
    return staging.duplicate_reading_keys(_classified_readings(spark, folder))


def ambiguous_asset_names(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised names shared by several master assets, and the staged rows they affect."""
    da, sp, sd = read(spark, folder, "dim_asset", "stg_production_hourly", "stg_downtime_events")
    return staging.ambiguous_asset_names(da, sp, sd)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings per reading day and arrival-lag bucket."""
    return staging.late_arrival_profile(_classified_readings(spark, folder))


def late_reading_cutoff_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volumes per asset counting only readings that arrived within 48 hours after the day."""
    return staging.late_reading_cutoff_daily(_classified_readings(spark, folder))


def unknown_asset_name_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Master assets proposed for staged names unknown only because of stray whitespace or controls."""
    da, sp, sd = read(spark, folder, "dim_asset", "stg_production_hourly", "stg_downtime_events")
    return staging.unknown_asset_name_repair(da, sp, sd)


def approx_unknown_name_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent unknown asset names among rejected readings."""
    return staging.unknown_name_heavy_hitters(_classified_readings(spark, folder))


def reason_code_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted reason codes for staged incidents whose code is missing or unusable."""
    from petromart.plans import reasons

    (staged,) = read(spark, folder, "stg_downtime_events")
    return reasons.fill_missing_codes(staged)


def asset_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Staged and master names one edit apart, grouped transitively."""
    from petromart.plans import names

    da, sp, sd = read(spark, folder, "dim_asset", "stg_production_hourly", "stg_downtime_events")
    return names.asset_name_clusters(da, sp, sd)


def uptime_split_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily uptime per producing asset-day with incident time split at midnight."""
    fp, fd = read(spark, folder, "fact_production_hourly", "fact_downtime_events")
    return downtime.uptime_split_daily(fp, fd)


def reading_gap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of clock hours with no reading inside each asset's reporting span (meter outages)."""
    return production.reading_gap_runs(_fact(spark, folder))


def asset_type_availability_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly availability per asset type and field, from production days and split downtime."""
    return downtime.asset_type_availability_monthly(
        *read(spark, folder, "fact_production_hourly", "fact_downtime_events", "dim_asset", "dim_field"))


def lost_production_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Oil and gas lost to downtime per reason code, estimated from each asset's usual hourly output."""
    return downtime.lost_production_by_reason(*read(spark, folder, "fact_production_hourly", "fact_downtime_events"))


def field_outage_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The most assets of each field down at one moment of each day, which points at common causes."""
    return downtime.field_outage_peaks(*read(spark, folder, "fact_downtime_events", "dim_asset"))


# ---------------------------------------------------- incidents and wells

def readings_around_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Each incident with the asset's last reading before it and the first one after it."""
    return incidents.readings_around_incidents(_incidents(spark, folder), _fact(spark, folder))


def time_to_failure_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset type, the chance of running longer than so many days without an unplanned outage."""
    return incidents.time_to_failure_curves(_incidents(spark, folder), *read(spark, folder, "dim_asset"))


def incident_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Reason codes that tend to follow each other on an asset."""
    return incidents.incident_sequences(_incidents(spark, folder))


def similar_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The three stored incidents whose descriptions resemble each staged one's most."""
    return incidents.similar_incidents(*read(spark, folder, "stg_downtime_events"), _incidents(spark, folder))


def well_rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a well's usual oil rate shifted to a new level."""
    return wells.well_rate_changes(_fact(spark, folder), *read(spark, folder, "dim_asset"))
