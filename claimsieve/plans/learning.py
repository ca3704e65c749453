"""Machine learning jobs that detect anomalies the fixed rules do not cover."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions.times import utc_day_start
from claimsieve.models import fraud, mixture, patients
from claimsieve.models.prices import PRICE_INPUTS, PriceModel
from claimsieve.operators import audits
from claimsieve.operators.billing import with_matched_prescription
from claimsieve.operators.duplicates import PRESCRIPTION_ORDER, RULE_COLUMNS
from claimsieve.session import materialize
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.workspace import Workspace


def claim_fraud_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a fraud model on audits before `holdout_from`, save it, and score every claim.

    Set `inputs.fraud_model` to a saved model to score new claims without retraining.
    """
    workspace = Workspace(spark, data_dir, settings)
    prescriptions = workspace.stored_prescriptions(
        *RULE_COLUMNS, "drug_code", "quantity"
    )
    features = fraud.build_claim_features(
        workspace.table("claims"), prescriptions, settings.window
    )
    verdicts = audits.get_latest_verdicts(workspace.table("claim_reviews"))
    labels = verdicts.withColumn(
        "data_split", _train_holdout_split("reviewed_at", settings)
    )
    if model_path := settings.inputs.get("fraud_model"):
        model = fraud.FraudModel.load(spark, model_path)
    else:
        model = fraud.FraudModel.fit(
            features, labels.filter(F.col("data_split") == "train")
        )
        model.save(workspace.output("fraud_model"))
    scores = (
        model.score(features)
        .join(labels, "id", "left")
        .fillna("unlabelled", "data_split")
    )
    return scores.select("id", "data_split", "score")


def fraud_model_training(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a fraud model on data before `holdout_from`, save it, and return its weights.

    Use the `scoring_model` output as `inputs.fraud_model` for `claim_scoring_stream`.
    """
    workspace = Workspace(spark, data_dir, settings)
    cutoff = utc_day_start(settings.holdout_from)
    claims = workspace.table("claims").filter(F.col("created_at") < cutoff)
    reviews = workspace.table("claim_reviews").filter(F.col("reviewed_at") < cutoff)
    prescriptions = workspace.prescriptions().filter(F.col("ts") < cutoff)
    prescriptions = materialize(
        prescriptions.select(*RULE_COLUMNS, "drug_code", "quantity")
    )
    features = fraud.build_claim_features(claims, prescriptions, settings.window)
    model_path = workspace.output("scoring_model")
    fraud.FraudModel.fit(features, audits.get_latest_verdicts(reviews)).save(model_path)
    return spark.read.parquet(f"{model_path}/weights")


def expected_claim_amounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and save a price model on claims before `holdout_from`; predict matched claim amounts.

    Set `inputs.price_model` to a saved model to predict amounts for new claims without retraining.
    """
    workspace = Workspace(spark, data_dir, settings)
    claims = workspace.table("claims").filter(F.col("amount") > 0)
    prescriptions = workspace.stored_prescriptions(
        *PRESCRIPTION_ORDER, "patient_id", *PRICE_INPUTS
    )
    matched_claims = materialize(
        with_matched_prescription(claims, prescriptions, settings.window)
        .filter(F.col("match").isNotNull())
        .withColumn("data_split", _train_holdout_split("created_at", settings))
        .select(
            "id", "amount", "data_split", *[f"match.{name}" for name in PRICE_INPUTS]
        )
    )
    if model_path := settings.inputs.get("price_model"):
        model = PriceModel.load(spark, model_path)
    else:
        model = PriceModel.fit(matched_claims.filter(F.col("data_split") == "train"))
        model.save(workspace.output("price_model"))
    return model.predict(matched_claims).drop(*PRICE_INPUTS)


def claim_amount_mixture(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit an unsupervised mixture model to separate normal from inflated claim amounts."""
    return mixture.fit_amount_mixture(
        Workspace(spark, data_dir, settings).table("claims")
    )


def patient_peer_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster patients into five groups by billing and drug usage, for peer comparison."""
    workspace = Workspace(spark, data_dir, settings)
    features = patients.compute_patient_measures(
        workspace.table("claims"), workspace.prescriptions()
    )
    return patients.assign_peer_groups(features)


def patient_anomaly_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank patients by how anomalous their billing and drug usage are, with the main reason."""
    workspace = Workspace(spark, data_dir, settings)
    features = patients.build_behaviour_features(
        workspace.table("claims"), workspace.prescriptions()
    )
    return patients.rank_anomalies(features)


def _train_holdout_split(ts: str, settings: Settings) -> Column:
    return F.when(F.col(ts) < utc_day_start(settings.holdout_from), "train").otherwise(
        "holdout"
    )
