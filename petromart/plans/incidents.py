"""What surrounds incidents: readings before and after them, runs between them, their order, and similar ones."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petromart.operators.asof import join_nearest
from petromart.operators.intervals import merge_chains, number_chains
from petromart.operators.joins import join_group_facts, with_asset
from petromart.operators.keys import freeze
from petromart.operators.ranking import top_k_per_group
from petromart.operators.validation import VOLUMES


def readings_around_incidents(fact_downtime: DataFrame, fact_production: DataFrame) -> DataFrame:
    """For each incident the asset's last reading before its start and the first from its end on, however far away.

    Readings within the incident don't count.  Without such a reading the columns are NULL.
    """
    incidents = fact_downtime.select("event_id", "asset_id", "start_dt", "end_dt")
    for name, moment in (("before", "start_dt"), ("after", "end_dt")):
        incidents = join_nearest(incidents, fact_production, "asset_id", moment, "prod_dt", list(VOLUMES), name, before=name == "before")
    return incidents.select("event_id", "asset_id", *(F.col(f"{name}.{c}").alias(f"{name}_{c.replace('prod_dt', 'dt')}")
                                                     for name in ("before", "after") for c in ("prod_dt", *VOLUMES)))


READINGS_AROUND_INCIDENTS_SQL = """
SELECT d.event_id, d.asset_id,
       b.prod_dt AS before_dt, b.oil_bbl AS before_oil_bbl, b.gas_mcf AS before_gas_mcf, b.water_bbl AS before_water_bbl,
       a.prod_dt AS after_dt, a.oil_bbl AS after_oil_bbl, a.gas_mcf AS after_gas_mcf, a.water_bbl AS after_water_bbl
FROM fact_downtime_events d
ASOF LEFT JOIN fact_production_hourly b ON b.asset_id = d.asset_id AND d.start_dt > b.prod_dt
ASOF LEFT JOIN fact_production_hourly a ON a.asset_id = d.asset_id AND d.end_dt <= a.prod_dt
"""


def time_to_failure_curves(fact_downtime: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Per asset type, the chance that an asset runs longer than so many days without an unplanned outage.

    A run lasts from the end of an outage to the start of the asset's next one.
    The last run of an asset has not failed yet; it counts as watched until the
    last incident of the table ends, which keeps assets that run well in the
    estimate (Kaplan and Meier's).  Time before an asset's first outage is unknown.
    """
    outages = merge_chains(fact_downtime.where("is_planned = 'N'"))
    until = F.lit(str(fact_downtime.agg(F.max("end_dt")).first()[0] or "1970-01-01")).cast("timestamp_ntz")
    following = F.lead("outage_start").over(Window.partitionBy("asset_id").orderBy("outage_no"))
    runs = outages.select("asset_id", "outage_end", following.alias("_failed_at")).select(
        "asset_id", F.col("_failed_at").isNotNull().alias("failed"),
        F.floor(F.timestamp_diff("SECOND", "outage_end", F.coalesce("_failed_at", until)) / 86400).cast("int").alias("run_days"))
    lengths = with_asset(runs, dim_asset, ("asset_type",)).groupBy("asset_type", "run_days").agg(
        F.count("*").alias("_runs"), F.count_if("failed").alias("n_failed"))
    of_type = Window.partitionBy("asset_type")  # a row for each length in days
    at_risk = lengths.withColumn("n_at_risk", F.sum("_runs").over(of_type.orderBy(F.desc("run_days")))).where("n_failed > 0")
    shorter = of_type.orderBy("run_days")
    # When the last runs at risk fail, nothing is left; before that the logarithm is finite.
    lasting = F.exp(F.sum(F.when(F.col("n_failed") < F.col("n_at_risk"), F.log(1 - F.col("n_failed") / F.col("n_at_risk")))).over(shorter))
    return at_risk.select("asset_type", "run_days", "n_at_risk", "n_failed",
                          F.when(F.col("n_failed") == F.col("n_at_risk"), 0.0).otherwise(lasting).alias("survival"))


TIME_TO_FAILURE_CURVES_SQL = """
WITH o AS (
  SELECT *, max(end_dt) OVER (PARTITION BY asset_id ORDER BY start_dt, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM fact_downtime_events WHERE is_planned = 'N'
), h AS (
  SELECT *, SUM(CASE WHEN prev_end IS NULL OR start_dt > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY asset_id ORDER BY start_dt, event_id ROWS UNBOUNDED PRECEDING) AS g
  FROM o
), outages AS (SELECT asset_id, MIN(start_dt) AS s, MAX(end_dt) AS e FROM h GROUP BY asset_id, g
), followed AS (SELECT *, lead(s) OVER (PARTITION BY asset_id ORDER BY s) AS next FROM outages
), runs AS (
  SELECT a.asset_type, next IS NOT NULL AS failed,
         date_diff('second', e, coalesce(next, (SELECT MAX(end_dt) FROM fact_downtime_events))) // 86400 AS run_days
  FROM followed JOIN dim_asset a USING (asset_id)
), steps AS (
  SELECT asset_type, run_days, COUNT(*) FILTER (WHERE failed) AS n_failed,
         (SELECT COUNT(*) FROM runs q WHERE q.asset_type = r.asset_type AND q.run_days >= r.run_days) AS n_at_risk
  FROM runs r GROUP BY asset_type, run_days
)
SELECT asset_type, CAST(run_days AS INTEGER) AS run_days, n_at_risk, n_failed,
       product(1 - n_failed / n_at_risk) OVER (PARTITION BY asset_type ORDER BY run_days) AS survival
FROM steps WHERE n_failed > 0
"""

CHAIN_GAP_HOURS = 72


def incident_sequences(fact_downtime: DataFrame, min_percent: int = 1) -> DataFrame:
    """Reason codes that follow each other on an asset: patterns that at least ``min_percent`` of all chains hold.

    An asset's incidents form a chain as long as each starts within 72 hours of
    the one before.  A chain holds a pattern if incidents with its codes start
    one after another, whatever lies between.  ``confidence`` is the share of
    the chains with all but the last code that hold the last one too.
    """
    code = F.upper(F.trim("reason_code"))
    coded = fact_downtime.withColumn("_code", code).where("_code <> ''").select(
        "event_id", "asset_id", "start_dt", (F.col("start_dt") + F.expr(f"INTERVAL {CHAIN_GAP_HOURS} HOURS")).alias("end_dt"), "_code")
    chained = number_chains(coded).join(coded.select("event_id", "_code"), "event_id")
    # Incidents that start together have no order, so they are one step.
    steps = chained.groupBy("asset_id", "outage_no", "start_dt").agg(F.sort_array(F.collect_set("_code")).alias("_codes"))
    chains = freeze(steps.groupBy("asset_id", "outage_no").agg(F.sort_array(F.collect_list(F.struct("start_dt", "_codes"))).alias("_steps"))
                    .select(F.col("_steps._codes").alias("sequence")))
    n = chains.count()
    # Half a chain less keeps rounding from asking for one more; the exact test follows.
    support = max(0.0, (n * min_percent / 100 - 0.5) / max(1, n))
    found = PrefixSpan(minSupport=support, maxPatternLength=2**31 - 1, sequenceCol="sequence").findFrequentSequentialPatterns(chains)
    single = found.where(F.forall("sequence", lambda step: F.size(step) == 1) & (100 * F.col("freq") >= min_percent * n)).select(
        F.flatten("sequence").alias("codes"), "freq")
    shorter = single.select(F.col("codes").alias("_start"), F.col("freq").alias("_start_freq"))
    return single.where(F.size("codes") > 1).join(shorter, F.slice("codes", 1, F.size("codes") - 1) == F.col("_start")).select(
        F.array_join("codes", " > ").alias("pattern"), F.size("codes").alias("n_codes"), F.col("freq").alias("n_chains"),
        (F.col("freq") / F.col("_start_freq")).alias("confidence"))


def description_words(text: Column) -> Column:
    """The words of a description in alphabetical order, lower-cased; none for NULL."""
    return F.coalesce(F.array_sort(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)), F.array().cast("array<string>"))


def similar_incidents(staged: DataFrame, fact_downtime: DataFrame, k: int = 3) -> DataFrame:
    """(load_id, rank, event_id, score): the ``k`` stored incidents whose descriptions resemble a staged one's most.

    The score is BM25's: a shared word counts for more the rarer it is, the
    more often the stored description has it and the shorter that is.  Equal
    scores go to the later incident.  Descriptions with the same words score
    alike, so each is compared once however many incidents carry it.
    """
    stored = fact_downtime.select("event_id", "start_dt", description_words(F.col("reason_desc")).alias("words")).where(F.size("words") > 0)
    n, length = stored.agg(F.count("*"), F.avg(F.size("words"))).first()
    latest = top_k_per_group(stored, ["words"], [F.desc("start_dt"), F.desc("event_id")], k, spread_by="event_id")
    bags = stored.groupBy("words").agg(F.count("*").alias("_n"))
    index = bags.select("words", "_n", F.size("words").alias("_length"), F.explode("words").alias("word")).groupBy("word", "words", "_length").agg(
        F.count("*").alias("_times"), F.first("_n").alias("_n"))
    holding = index.groupBy("word").agg(F.sum("_n").alias("_holding"))

    wanted = staged.select("load_id", F.array_distinct(description_words(F.col("reason_desc"))).alias("asked")).where(F.size("asked") > 0)
    weight = F.log(1 + (F.lit(n or 0) - F.col("_holding") + 0.5) / (F.col("_holding") + 0.5))
    scored = (wanted.select("asked").distinct().select("asked", F.explode("asked").alias("word")).join(holding, "word").join(index, "word")
              .groupBy("asked", "words").agg(F.round(F.sum(
                  weight * 2.2 * F.col("_times") / (F.col("_times") + 0.3 + 0.9 * F.col("_length") / F.lit(length or 1.0))), 6).alias("score")))
    best = top_k_per_group(scored.join(latest.drop("rank"), "words").drop("words"), ["asked"],
                           [F.desc("score"), F.desc("start_dt"), F.desc("event_id")], k, spread_by="event_id")
    lists = best.groupBy("asked").agg(F.collect_list(F.struct("rank", "event_id", "score")).alias("_best"))
    return join_group_facts(wanted, lists, "asked", "load_id").select("load_id", F.inline("_best"))


SIMILAR_INCIDENTS_SQL = r"""
WITH stored AS (
  SELECT event_id, start_dt, regexp_extract_all(lower(reason_desc), '[\p{L}\p{Nd}]+') AS words FROM fact_downtime_events
), docs AS (SELECT * FROM stored WHERE len(words) > 0
), facts AS (SELECT COUNT(*) AS n, AVG(len(words)) AS l FROM docs
), index AS (SELECT event_id, start_dt, len(words) AS l, word, COUNT(*) AS f FROM (SELECT *, unnest(words) AS word FROM docs) GROUP BY ALL
), holding AS (SELECT word, COUNT(*) AS n FROM index GROUP BY word
), asked AS (
  SELECT DISTINCT load_id, unnest(regexp_extract_all(lower(reason_desc), '[\p{L}\p{Nd}]+')) AS word FROM stg_downtime_events
), scored AS (
  SELECT load_id, event_id, start_dt,
         round(SUM(ln(1 + (facts.n - h.n + 0.5) / (h.n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * i.l / facts.l)), 6) AS score
  FROM asked JOIN holding h USING (word) JOIN index i USING (word) CROSS JOIN facts GROUP BY ALL
), ranked AS (SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY score DESC, start_dt DESC, event_id DESC) AS rank FROM scored)
SELECT load_id, CAST(rank AS INTEGER) AS rank, event_id, score FROM ranked WHERE rank <= 3
"""
