"""Drug dictionary operators: resolve names to groups, list alternatives and apply edits.

The dictionary has one row per name and synonym set (`idx`, `drug_name`, `grp`). Names are matched
exactly. A name that appears in several sets resolves to the group of its first row, and an
unlisted name forms its own group.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions.text import collect_sorted_set
from claimsieve.operators.components import connected_components
from claimsieve.operators.ordered import with_global_row_number
from claimsieve.operators.skew import lookup_join
from claimsieve.session import materialize

# Three seed synonym sets for sites that do not have a dictionary yet.
DEFAULT_SYNONYM_SETS = {
    "propranolol": ["Inderal", "PROPRANOLOL", "Avlocardyl", "Betadren", "Bedranol"],
    "hydrocodone": ["Vicodin", "Adol", "Hycet", "Lortab", "Lorcet", "Norco"],
    "antibiotic": [
        "amoxicillin",
        "penicillin",
        "ampicillin",
        "erythromycin",
        "streptomycin",
        "sulfonamide",
        "tetracycline",
    ],
}


def build_synonym_dim(
    spark: SparkSession, synonym_sets: dict[str, list[str]] = DEFAULT_SYNONYM_SETS
) -> DataFrame:
    """Build a dictionary table from a mapping of group labels to drug names."""
    labels, names = zip(
        *[(label, name) for label, members in synonym_sets.items() for name in members]
    )
    columns = {"idx": range(len(names)), "drug_name": names, "grp": labels}
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def get_drug_groups(dictionary: DataFrame) -> DataFrame:
    """Return one row per listed `drug_name`, with its `grp`."""
    return dictionary.groupBy("drug_name").agg(F.min_by("grp", "idx").alias("grp"))


def resolve_synonyms(
    df: DataFrame, dictionary: DataFrame, drug_col: str = "rxe_drug"
) -> DataFrame:
    """Add `grp` and `is_listed` for the drug in `drug_col`. Supports streaming DataFrames."""
    joined = lookup_join(
        df, get_drug_groups(dictionary).toDF(drug_col, "_listed_in"), [drug_col]
    )
    resolved_cols = {
        "grp": F.coalesce("_listed_in", drug_col),
        "is_listed": F.isnotnull("_listed_in"),
    }
    return joined.withColumns(resolved_cols).drop("_listed_in")


def get_alternative_names(dictionary: DataFrame) -> DataFrame:
    """Return each listed `drug_name` with its `synonyms` and `alternatives` (excluding itself)."""
    synonym_sets = dictionary.groupBy("grp").agg(
        collect_sorted_set("drug_name").alias("synonyms")
    )
    alternatives = F.array_remove("synonyms", F.col("drug_name")).alias("alternatives")
    return (
        get_drug_groups(dictionary)
        .join(synonym_sets, "grp")
        .select("drug_name", "synonyms", alternatives)
    )


def with_synonyms(
    df: DataFrame, dictionary: DataFrame, drug_col: str = "drug_name"
) -> DataFrame:
    """Add `is_listed`, `synonyms` and `alternatives`; an unlisted name maps only to itself."""
    synonym_sets = get_alternative_names(dictionary).select(
        F.col("drug_name").alias(drug_col), "synonyms"
    )
    synonyms = F.coalesce("synonyms", F.array(drug_col))
    return lookup_join(df, synonym_sets, [drug_col]).select(
        *df.columns,
        F.isnotnull("synonyms").alias("is_listed"),
        synonyms.alias("synonyms"),
        F.array_remove(synonyms, F.col(drug_col)).alias("alternatives"),
    )


def list_drug_names(dictionary: DataFrame) -> DataFrame:
    """Return each distinct listed name with its resolved group and all sets that contain it."""
    return dictionary.groupBy("drug_name").agg(
        F.min_by("grp", "idx").alias("grp"),
        collect_sorted_set("grp").alias("all_groups"),
    )


def compute_drug_families(dictionary: DataFrame) -> DataFrame:
    """Assign each name a `family`: the smallest name connected to it through overlapping sets."""
    representatives = dictionary.groupBy("grp").agg(F.min("drug_name").alias("head"))
    members = lookup_join(dictionary, representatives, ["grp"])
    families = connected_components(members.select("drug_name", "head"))
    # Count each set only on its representative (`head`), so a family's set count is a simple sum.
    names = materialize(
        members.groupBy("drug_name")
        .agg(
            F.count_distinct(
                F.when(F.col("drug_name") == F.col("head"), F.col("grp"))
            ).alias("n")
        )
        .join(families.toDF("drug_name", "family"), "drug_name", "left")
        .withColumn("family", F.coalesce("family", "drug_name"))
    )
    family_sizes = names.groupBy("family").agg(
        F.count("*").alias("name_count"), F.sum("n").alias("set_count")
    )
    return lookup_join(names.drop("n"), family_sizes, ["family"])


def validate_edits(changes: DataFrame) -> DataFrame:
    """Deduplicate edits and add a rejection `reason`, which is null for valid edits."""
    kind = F.col("change_kind")
    reason = (
        F.when(F.col("drug_name").isNull(), "missing_name")
        .when(kind.isNull() | ~kind.isin("put", "drop"), "unknown_kind")
        .when((kind == "put") & F.col("grp").isNull(), "missing_group")
    )
    return changes.distinct().withColumn("reason", reason)


def get_latest_edits(changes: DataFrame) -> DataFrame:
    """Return the `grp` from the latest valid edit of each `drug_name`, or null if dropped."""
    target_group = F.when(F.col("change_kind") == "put", F.col("grp"))
    valid_edits = validate_edits(changes).filter(F.col("reason").isNull())
    return valid_edits.groupBy("drug_name").agg(
        F.max_by(target_group, F.struct("changed_at", "change_id")).alias("grp")
    )


def with_edited_group(prescriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Add `new_grp`, the group that each prescription would have after the edits."""
    edited_groups = get_latest_edits(changes).select(
        "drug_name", F.coalesce("grp", "drug_name")
    )
    joined = lookup_join(
        prescriptions, edited_groups.toDF("rxe_drug", "new_grp"), ["rxe_drug"]
    )
    return joined.withColumn("new_grp", F.coalesce("new_grp", "grp"))


def apply_edits(dictionary: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes. Updated names keep their `idx`; new names are appended."""
    edits = get_latest_edits(changes)
    positions = dictionary.groupBy("drug_name").agg(F.min("idx").alias("idx"))
    upserts = materialize(
        edits.filter(F.col("grp").isNotNull()).join(positions, "drug_name", "left")
    )
    max_idx = dictionary.agg(F.coalesce(F.max("idx"), F.lit(-1))).scalar()
    inserts = with_global_row_number(
        upserts.filter(F.col("idx").isNull()), [F.col("drug_name")]
    )
    return (
        dictionary.join(edits, "drug_name", "left_anti")
        .unionByName(upserts.filter(F.col("idx").isNotNull()))
        .unionByName(inserts.withColumn("idx", max_idx + F.col("place")).drop("place"))
        .select("idx", "drug_name", "grp")
    )
