"""Screen orders against both fraud rules before they become messages and claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.text import pad_patient_id
from claimsieve.operators.outliers import compute_claim_threshold
from claimsieve.operators.skew import salted_join
from claimsieve.operators.synonyms import resolve_synonyms


def validate_orders(orders: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Deduplicate orders and add the drug group `grp`, plus a `reason` if they cannot be screened."""
    missing_drug = F.isnull("drug_name") | (F.col("drug_name") == "")
    reason = F.when(F.isnull("patient_id"), "no_patient").when(missing_drug, "no_drug")
    resolved = resolve_synonyms(orders.distinct(), dictionary, "drug_name")
    return resolved.select(*orders.columns, "grp", reason.alias("reason"))


def screen_orders(
    orders: DataFrame, prescriptions: DataFrame, claims: DataFrame, k: float = 1.0
) -> DataFrame:
    """Add `other_names`, `above_bound` and a `decision` (hold or release) to validated orders.

    `other_names` lists the drug's synonyms that the patient was ever prescribed, or has in an order
    with a smaller id. To avoid a self-join of orders, each of a patient's drug names is aggregated
    to its first order, so the array joined to an order is no larger than a synonym set.
    """
    join_keys = ["patient_key", "grp"]
    keyed_orders = orders.withColumn("patient_key", pad_patient_id("patient_id"))
    prescribed = prescriptions.select("patient_id", "grp", "rxe_drug").toDF(
        *join_keys, "drug_name"
    )
    name_history = (
        keyed_orders.select(*join_keys, "drug_name", "order_id")
        .unionByName(prescribed, allowMissingColumns=True)
        .groupBy(*join_keys, "drug_name")
        .agg(
            F.bool_or(F.isnull("order_id")).alias("is_prescribed"),
            F.min("order_id").alias("since"),
        )
        .groupBy(*join_keys)
        .agg(
            F.collect_list(F.struct("drug_name", "is_prescribed", "since")).alias(
                "names"
            )
        )
        .filter(F.size("names") > 1)
    )
    prior_synonyms = F.filter(
        "names",
        lambda entry: (entry.drug_name != F.col("drug_name"))
        & (entry.is_prescribed | (entry.since < F.col("order_id"))),
    )
    exceeds_threshold = F.col("amount") > compute_claim_threshold(claims, k).scalar()
    should_hold = (F.size("other_names") > 0) | F.col("above_bound")
    return (
        salted_join(keyed_orders, name_history, join_keys, "left")
        .select(
            *orders.columns,
            F.coalesce(F.sort_array(prior_synonyms.drug_name), F.array()).alias(
                "other_names"
            ),
            F.coalesce(exceeds_threshold, F.lit(False)).alias("above_bound"),
        )
        .withColumn("decision", F.when(should_hold, "hold").otherwise("release"))
    )
