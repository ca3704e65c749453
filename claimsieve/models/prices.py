"""Expected prescription cost, modelled as a dispensing fee plus a price per unit of the drug."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.operators.skew import lookup_join
from claimsieve.session import materialize
from claimsieve.sources import folders

PRICE_INPUTS = ("drug_code", "grp", "quantity")

# Lookup keys in priority order. The code is robust to misspellings; the group covers unseen codes.
_LEVELS = ("drug_code", "grp")
_MIN_CLAIMS = 2
_MIN_PRICE = 0.01
_MAX_QUANTITY = 1e9


@dataclass(frozen=True)
class PriceModel:
    """Price model with one `rates` row per drug code and per group, plus a global fallback.

    Rates are medians, so they are robust to inflated claims in the training data.
    """

    rates: DataFrame

    @classmethod
    def fit(cls, claims: DataFrame) -> Self:
        """Fit on a materialized DataFrame of claims with `amount` and `PRICE_INPUTS` columns."""
        train_df = claims.filter(
            (F.col("amount") > 0) & F.col("grp").isNotNull()
        ).select(
            *_LEVELS,
            _valid_quantity().alias("quantity"),
            F.col("amount").cast("double").alias("price"),
        )
        fee = _estimate_dispensing_fee(train_df)
        keys = F.array(*_LEVELS, F.lit("all"))
        rate = F.struct(
            F.lit(fee).alias("fee"),
            _median((F.col("price") - fee) / F.col("quantity")).alias("unit_price"),
            _median("price").alias("typical_price"),
        )
        rates = (
            train_df.select(
                F.posexplode(keys).alias("level", "key"), "quantity", "price"
            )
            .filter(F.col("key").isNotNull())
            .groupBy("level", "key")
            .agg(F.count("*").alias("claim_count"), rate.alias("rate"))
            .filter(
                (F.col("claim_count") >= _MIN_CLAIMS) | (F.col("level") == len(_LEVELS))
            )
        )
        return cls(materialize(rates))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a positive `expected_amount` based on the nullable `PRICE_INPUTS` columns."""
        joined = df
        for level, name in enumerate(_LEVELS):
            rates = self.rates.filter(F.col("level") == level).select("key", "rate")
            joined = lookup_join(joined, rates.toDF(name, f"_{name}_rate"), [name])
        global_rate = (
            self.rates.filter(F.col("level") == len(_LEVELS)).select("rate").scalar()
        )
        rate = F.coalesce(*[f"_{name}_rate" for name in _LEVELS], global_rate)
        price = F.coalesce(
            rate.fee + rate.unit_price * _valid_quantity(), rate.typical_price
        )
        expected = F.greatest(price, F.lit(_MIN_PRICE))
        return joined.select(*df.columns, expected.alias("expected_amount"))

    def save(self, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        folders.overwrite_table(self.rates, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        return cls(spark.read.parquet(path))


def _estimate_dispensing_fee(df: DataFrame) -> float:
    """Regress median price on quantity per group and return the median intercept, floored at 0."""
    median_prices = (
        df.filter(F.col("quantity").isNotNull())
        .groupBy("grp", "quantity")
        .agg(_median("price").alias("price"), F.count("*").alias("claim_count"))
        .filter(F.col("claim_count") >= _MIN_CLAIMS)
    )
    fees = median_prices.groupBy("grp").agg(
        F.regr_intercept("price", "quantity").alias("fee")
    )
    return max(fees.agg(_median("fee")).first()[0] or 0.0, 0.0)


def _valid_quantity() -> Column:
    quantity = F.col("quantity")
    return F.when((quantity > 0) & (quantity < _MAX_QUANTITY), quantity)


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, 1000)
