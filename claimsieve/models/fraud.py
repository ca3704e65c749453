"""Fraud probability scoring for claims, trained on audit verdicts."""

import math
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions.times import DAY, HOUR
from claimsieve.models.prices import PRICE_INPUTS, PriceModel
from claimsieve.operators import billing
from claimsieve.session import materialize
from claimsieve.sources import folders


def get_lookback(window: timedelta = HOUR) -> timedelta:
    """Return how much claim and prescription history is needed to build a claim's features."""
    return max(DAY, 2 * window)


def build_claim_features(
    claims: DataFrame, resolved: DataFrame, window: timedelta = HOUR
) -> DataFrame:
    """Return the claims with all model inputs except labels, as a materialized DataFrame."""
    billed = materialize(billing.with_previous_bill(claims))
    matched = billing.with_matched_prescription(
        billed, billing.mark_duplicates(resolved, window), window
    )
    match_cols = [f"match.{name}" for name in (*PRICE_INPUTS, "is_duplicate")]
    return materialize(matched.select(*claims.columns, "previous_id", *match_cols))


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression on a small set of fraud indicators, to keep scores explainable."""

    prices: PriceModel
    weights: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame, labels: DataFrame) -> Self:
        """Fit on `build_claim_features` output and labels (`id`, `is_fraud`) for a subset of it."""
        price_model = PriceModel.fit(features)
        indicators = _fraud_indicators()
        labelled = price_model.predict(
            features.join(labels.select("id", "is_fraud"), "id")
        )
        train_df = materialize(
            labelled.withColumns(indicators).select(
                *indicators, F.col("is_fraud").cast("int").alias("label")
            )
        )
        n_rows, n_fraud = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_fraud in (0, n_rows):
            return cls(
                price_model,
                {"intercept": math.log((n_fraud + 1) / (n_rows - n_fraud + 1))},
            )
        vectors = VectorAssembler(
            inputCols=list(indicators), outputCol="features"
        ).transform(train_df)
        model = LogisticRegression(regParam=1 / n_rows, tol=1e-4).fit(vectors)
        weights = dict(zip(indicators, map(float, model.coefficients)))
        return cls(price_model, {"intercept": model.intercept, **weights})

    def score(self, features: DataFrame, *extra_cols: str) -> DataFrame:
        """Return `id`, `extra_cols` and fraud probability `score` for `build_claim_features` rows."""
        terms = _fraud_indicators() | {"intercept": F.lit(1.0)}
        log_odds = sum(terms[name] * weight for name, weight in self.weights.items())
        probability = 1 / (1 + F.exp(-log_odds))
        return self.prices.predict(features).select(
            "id", *extra_cols, probability.alias("score")
        )

    def save(self, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        weights = pa.table(
            {"sign": list(self.weights), "weight": list(self.weights.values())}
        )
        spark = self.prices.rates.sparkSession
        folders.overwrite_table(
            spark.createDataFrame(weights).coalesce(1), f"{path}/weights"
        )
        self.prices.save(f"{path}/prices")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a complete model has been saved at `path`."""
        return folders.exists(spark, f"{path}/prices/_SUCCESS")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        weights = dict(spark.read.parquet(f"{path}/weights").collect())
        return cls(PriceModel.load(spark, f"{path}/prices"), weights)


def _fraud_indicators() -> dict[str, Column]:
    amount = F.greatest(F.col("amount").cast("double"), F.lit(0.01))
    log_markup = F.log(amount / F.col("expected_amount"))
    is_matched = F.isnotnull("grp")
    has_timestamp = F.isnotnull("created_at")
    is_duplicate = F.coalesce("is_duplicate", F.lit(False))
    is_double_billed = F.isnotnull("previous_id")

    def scale_markup(low: float, high: float) -> Column:
        """Log-scale the markup: 0 up to `low` times the expected amount, 1 from `high` times."""
        scaled = (log_markup - math.log(low)) / math.log(high / low)
        return F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))

    indicators = {
        "log_amount": F.log1p(amount),
        "overpriced": F.when(is_matched, scale_markup(1.3, 2.5)).otherwise(0.0),
        "grossly_overpriced": scale_markup(2.5, 30),
        "without_prescription": has_timestamp & ~is_matched,
        "undated": ~has_timestamp,
        "bills_duplicate": is_duplicate,
        "billed_twice": is_double_billed,
        "duplicate_billed_twice": is_duplicate & is_double_billed,
    }
    return {name: indicator.cast("double") for name, indicator in indicators.items()}
