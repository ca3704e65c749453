"""Jobs that detect high-cost outliers and duplicate claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions import times
from claimsieve.operators import audits, baselines, billing, distribution, outliers
from claimsieve.schemas import CLAIMS, enforce_schema
from claimsieve.session import materialize
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources import folders
from claimsieve.sources.tables import KeyedTable
from claimsieve.workspace import Workspace


def suspicious_claims_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the CSV report with all claims above the mean plus `k` standard deviations.

    A database source is read once, so the threshold and the flagged claims use the same snapshot.
    """
    workspace = Workspace(spark, data_dir, settings)
    claims = workspace.table("claims")
    claims.printSchema()
    report_rows = outliers.suspicious_claims(claims, settings.k, settings.single_file)
    return folders.write_report(report_rows, workspace.output("suspicious_claims"))


def claim_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the count, mean, standard deviation and outlier threshold of all claim amounts."""
    return outliers.claim_stats(_read_claims(spark, data_dir, settings), settings.k)


def claim_stats_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge new claims into a stored monthly summary and return the cumulative threshold by month.

    Only unprocessed files are read. Claims for any month may arrive at any time, and redelivered
    claims are deduplicated by id across all files.
    """
    workspace = Workspace(spark, data_dir, settings)
    claims = workspace.table("claims")
    path = workspace.output("claim_loads")
    summary = folders.VersionedTable(
        spark, f"{path}/summary", baselines.load_summaries(claims).schema
    )
    new_files = folders.find_unprocessed_files(claims, f"{path}/files")
    if new_paths := [file.path for file in new_files.collect()]:
        # The load number only advances on commit, so the next run aggregates an interrupted load.
        load_no = summary.version() + 1
        batch = enforce_schema(spark.read.parquet(*new_paths), CLAIMS, "claims")
        batch = batch.drop("patient_id").withColumn("load_no", F.lit(load_no))
        ingested = KeyedTable(spark, f"{path}/claims", batch.schema, "id")
        ingested.append(materialize(batch.dropDuplicates(["id"])))
        batch_summary = baselines.load_summaries(
            ingested.read().filter(F.col("load_no") == load_no)
        )
        summary.commit(baselines.merged_summaries(summary.read(), batch_summary))
        new_files.write.mode("append").parquet(f"{path}/files")
    return baselines.stats_after_each_load(summary.read(), settings.k)


def claims_by_amount(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all claims by amount, with the cumulative amount an audit would cover at each rank."""
    return outliers.rank_claims_by_amount(_read_claims(spark, data_dir, settings))


def largest_claims_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each month's 20 largest claims and whether they exceed the global threshold."""
    return outliers.get_top_claims_by_month(
        _read_claims(spark, data_dir, settings), settings.k
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show what the outlier rule would flag at multipliers from 0.5 to 6, to help tune `k`."""
    return outliers.sweep_thresholds(_read_claims(spark, data_dir, settings))


def suspicious_patients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate flagged claims by patient to highlight repeat cases."""
    return outliers.summarize_suspicious_patients(
        _read_claims(spark, data_dir, settings), settings.k
    )


def report_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List claims added to or removed from the report since `previous_report_day`."""
    claims = _read_claims(spark, data_dir, settings)
    return outliers.find_report_changes(
        claims, settings.previous_report_day, settings.k
    )


def claim_audit_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample 50 flagged and 50 unflagged claims per month so auditors can evaluate the rule."""
    return audits.sample_for_audit(_read_claims(spark, data_dir, settings), settings.k)


def outlier_rule_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the outlier rule against audit verdicts at multipliers from 0.5 to 6."""
    workspace = Workspace(spark, data_dir, settings)
    return audits.evaluate_rule_accuracy(
        workspace.table("claims"), workspace.table("claim_reviews")
    )


def suspicious_claims_by_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag outliers within each day and write one partition per day; `days` limits a rerun."""
    workspace = Workspace(spark, data_dir, settings)
    claims = workspace.table("claims").filter(
        times.is_on_days("created_at", settings.days)
    )
    flagged = baselines.daily_outliers(claims, settings.k)
    path = workspace.output("daily_suspicious_claims")
    return folders.overwrite_day_partitions(flagged, path, "claim_day", settings.days)


def trailing_bound_claims(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag outliers against a trailing 30-day baseline, so the threshold tracks price changes."""
    return baselines.trailing_outliers(
        _read_claims(spark, data_dir, settings), settings.k
    )


def patient_history_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag outliers against each patient's own history, given at least five prior claims."""
    return baselines.history_outliers(
        _read_claims(spark, data_dir, settings), settings.k
    )


def robust_claim_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag claims five median absolute deviations above the median; robust to extreme amounts."""
    return distribution.find_mad_outliers(_read_claims(spark, data_dir, settings))


def clipped_claim_bound(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the threshold at each iteration of three-sigma clipping, until it converges."""
    return distribution.compute_clipped_bounds(_read_claims(spark, data_dir, settings))


def claim_amount_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper quantiles of claim amounts, per month and overall."""
    return distribution.estimate_amount_quantiles(
        _read_claims(spark, data_dir, settings)
    )


def double_billed_claims(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find claims with the same patient and amount as another claim less than a day earlier."""
    return billing.find_double_billed_claims(_read_claims(spark, data_dir, settings))


def _read_claims(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return Workspace(spark, data_dir, settings).table("claims")
