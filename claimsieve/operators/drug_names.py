"""Drug name usage statistics and detection of names missing from the dictionary."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.text import ascii_lower
from claimsieve.functions.times import format_month, utc_month
from claimsieve.operators.skew import lookup_join, salted_join
from claimsieve.operators.synonyms import list_drug_names
from claimsieve.session import materialize

# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def count_name_usage(prescriptions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each dictionary name with its synonym sets and prescription count."""
    counts = prescriptions.groupBy("rxe_drug").count().toDF("drug_name", "rx_count")
    return (
        list_drug_names(dictionary)
        .join(counts, "drug_name", "left")
        .fillna(0, "rx_count")
    )


def count_monthly_usage(resolved: DataFrame) -> DataFrame:
    """Count prescriptions and patients per month and name, and compare them with group totals."""
    group_keys = ["rx_month", "grp"]
    name_keys = ["rx_month", "grp", "rxe_drug"]
    counts = (
        resolved.withColumn("rx_month", utc_month("ts"))
        .groupingSets([name_keys, group_keys], *name_keys)
        .agg(
            F.count("*").alias("rx_count"),
            F.count_distinct("patient_id").alias("patient_count"),
        )
    )
    # Each window partition has one row per synonym plus the group subtotal, which is the maximum.
    group_window = Window.partitionBy(*group_keys)
    return counts.select(
        "rx_month",
        "rxe_drug",
        "grp",
        "rx_count",
        "patient_count",
        F.max("patient_count").over(group_window).alias("group_patients"),
        (F.col("rx_count") / F.max("rx_count").over(group_window)).alias("name_share"),
    ).filter(F.col("rxe_drug").isNotNull())


def build_patient_sketches(resolved: DataFrame) -> DataFrame:
    """Return the prescription count and a HyperLogLog sketch of patients per group and month."""
    return resolved.groupBy("grp", utc_month("ts").alias("rx_month")).agg(
        F.count("*").alias("rx_count"),
        F.hll_sketch_agg("patient_id", _SKETCH_BITS).alias("patients"),
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per group, for each month in `sketches` and overall (`all`)."""
    periods = F.explode(F.array(format_month("rx_month"), F.lit("all")))
    merged = (
        sketches.withColumn("rx_period", periods)
        .groupBy("grp", "rx_period")
        .agg(
            F.sum("rx_count").alias("rx_count"),
            F.hll_union_agg("patients").alias("patients"),
        )
    )
    # A self-union forces an estimate from the registers alone, making it independent of row order.
    estimate = F.hll_sketch_estimate(F.hll_union("patients", "patients"))
    return merged.withColumn("patient_estimate", estimate).drop("patients")


def find_heavy_hitters(
    prescriptions: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the patients, doctors and drug names with at least `min_share` of all prescriptions."""
    keys = prescriptions.select(
        F.col("patient_id").alias("patient"),
        F.col("doctor_id").alias("doctor"),
        F.col("rxe_drug").alias("drug"),
    )
    counts = materialize(
        keys.unpivot([], keys.columns, "key_kind", "key_text")
        .filter(F.col("key_text").isNotNull())
        .groupBy("key_kind", "key_text")
        .agg(F.count("*").alias("rx_estimate"))
    )
    total_count = (
        counts.filter(F.col("key_kind") == "drug").agg(F.sum("rx_estimate")).scalar()
    )
    return counts.filter(F.col("rx_estimate") >= total_count * min_share)


def find_synonym_candidates(resolved: DataFrame) -> DataFrame:
    """Propose a group for each unlisted name, from listed names sharing its most frequent drug code."""

    def get_most_frequent(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
        mode = F.min_by(value_col, F.struct(-F.col("count"), value_col))
        return df.groupBy(key_col).agg(mode, F.max("count"))

    coded = resolved.filter(F.col("drug_code").isNotNull())
    counts = materialize(
        coded.groupBy("rxe_drug", "drug_code", "grp", "is_listed").count()
    )
    support = (
        counts.filter("is_listed")
        .groupBy("drug_code", "grp")
        .agg(F.sum("count").alias("count"))
    )
    top_codes = get_most_frequent(
        counts.filter(~F.col("is_listed")), "rxe_drug", "drug_code"
    )
    top_groups = get_most_frequent(support, "drug_code", "grp")
    return salted_join(
        top_codes.toDF("rxe_drug", "drug_code", "rx_count"),
        top_groups.toDF("drug_code", "proposed_grp", "support_count"),
        ["drug_code"],
    ).select("rxe_drug", "drug_code", "proposed_grp", "rx_count", "support_count")


def find_unlisted_names(
    resolved: DataFrame, dictionary: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return prescribed names missing from the dictionary, with the closest fuzzy match, if any."""
    unlisted = materialize(
        resolved.filter(~F.col("is_listed"))
        .groupBy("rxe_drug")
        .agg(
            F.count("*").alias("rx_count"),
            F.count_distinct("patient_id").alias("patient_count"),
        )
    )
    suggestions = find_closest_spellings(
        unlisted.select("rxe_drug"), dictionary, max_edits
    )
    return unlisted.join(suggestions, "rxe_drug", "left")


def find_closest_spellings(
    names: DataFrame, dictionary: DataFrame, max_edits: int
) -> DataFrame:
    """Return the closest dictionary `suggestion` and its edit `distance` per matched `rxe_drug`.

    If a dictionary name is split into `max_edits + 1` segments, at least one appears unchanged in
    any match, shifted by at most `max_edits` positions. Segments serve as blocking keys, so only
    names sharing one are compared. ASCII case is ignored, and ties go to the name listed first.
    """
    num_segments = max_edits + 1
    offsets = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    segment_indices = F.sequence(F.lit(0), F.lit(max_edits))

    def extract_segment(text_col: str, shift: Column | int) -> Column:
        start = F.floor(F.col("length") * F.col("piece_no") / num_segments)
        end = F.floor(F.col("length") * (F.col("piece_no") + 1) / num_segments)
        return F.substring(
            text_col, F.greatest(start + shift, F.lit(0)) + 1, end - start
        )

    dictionary_segments = (
        dictionary.select("idx", "drug_name", ascii_lower("drug_name").alias("listed"))
        .withColumn("length", F.length("listed"))
        .withColumn("piece_no", F.explode(segment_indices))
        .withColumn("piece", extract_segment("listed", 0))
    )
    shifted_segments = F.array_distinct(
        F.transform(offsets, lambda shift: extract_segment("typed", shift))
    )
    probes = (
        names.withColumn("typed", ascii_lower("rxe_drug"))
        .withColumn(
            "length", F.explode(F.transform(offsets, lambda n: F.length("typed") + n))
        )
        .withColumn("piece_no", F.explode(segment_indices))
        .withColumn("piece", F.explode(shifted_segments))
    )
    return (
        lookup_join(
            probes, dictionary_segments, ["length", "piece_no", "piece"], "inner"
        )
        .withColumn("distance", F.levenshtein("typed", "listed", max_edits))
        .filter(F.col("distance") >= 0)
        .groupBy("rxe_drug")
        .agg(
            F.min_by("drug_name", F.struct("distance", "idx")).alias("suggestion"),
            F.min("distance").alias("distance"),
        )
    )
