"""The duplicate-prescription rule: a patient is prescribed the same drug under different names.

The functions differ in how close in time the prescriptions must be: no limit, in one tumbling
window, in one session, or within a window of each other. All take prescriptions whose names
are resolved to a `grp`. The sets of names they collect are bounded by the size of a synonym
set, regardless of how many prescriptions a patient has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions import times
from claimsieve.functions.text import ascii_lower, collect_sorted_set
from claimsieve.functions.times import DAY, HOUR
from claimsieve.operators.ordered import OrderedGroups, max_aggregate
from claimsieve.operators.skew import salted_join
from claimsieve.operators.synonyms import resolve_synonyms, with_edited_group
from claimsieve.session import materialize, shuffle_partitions

CASE_KEY = ("patient_id", "grp")
PRESCRIPTION_ORDER = ("ts", "message_id", "rxe_no")
RULE_COLUMNS = (*PRESCRIPTION_ORDER, *CASE_KEY, "rxe_drug")

SWEEP_WINDOWS = (
    timedelta(minutes=1),
    timedelta(minutes=10),
    HOUR,
    DAY,
    7 * DAY,
    30 * DAY,
)

_BURSTS_PER_WINDOW = 60


def case_summary_aggs() -> list[Column]:
    """Return aggregate expressions for `first_ts`, `last_ts`, `drugs` and `rx_count`."""
    return [
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        collect_sorted_set("rxe_drug").alias("drugs"),
        F.count("*").alias("rx_count"),
    ]


def merge_summary_aggs() -> list[Column]:
    """Return aggregate expressions that merge a bounded number of `case_summary_aggs` rows."""
    return [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("drugs")))).alias(
            "drugs"
        ),
        F.sum("rx_count").alias("rx_count"),
    ]


def has_multiple_names(drugs_col: str = "drugs") -> Column:
    """Return a predicate that is true when a summary has more than one drug name."""
    return F.size(drugs_col) > 1


def duplicate_rx(resolved: DataFrame) -> DataFrame:
    """Return one row per patient and group with multiple drug names, with no time limit."""
    cases = (
        resolved.groupBy(*CASE_KEY)
        .agg(*case_summary_aggs())
        .filter(has_multiple_names())
    )
    name_count = F.size("drugs").cast("long").alias("name_count")
    return cases.select(
        *CASE_KEY, "drugs", name_count, "rx_count", "first_ts", "last_ts"
    )


def find_duplicates_ignoring_case(
    resolved: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Apply the `duplicate_rx` rule ignoring ASCII case, and flag what exact matching misses."""
    name = F.col("name")
    normalized_rx = resolved.select(
        "patient_id",
        ascii_lower("rxe_drug").alias("name"),
        F.col("is_listed").alias("is_exact"),
    )
    normalized_dictionary = dictionary.withColumn("drug_name", ascii_lower("drug_name"))
    return (
        resolve_synonyms(normalized_rx, normalized_dictionary, "name")
        .groupBy(*CASE_KEY)
        .agg(
            collect_sorted_set(name).alias("drugs"),
            F.count("*").alias("rx_count"),
            (F.size(F.collect_set(F.when(F.col("is_exact"), name))) < 2).alias(
                "missed_by_exact"
            ),
        )
        .filter(has_multiple_names())
    )


def compute_dictionary_impact(resolved: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the `duplicate_rx` cases that dictionary changes would open, close or alter."""

    def collect_case_drugs(version: int) -> Column:
        drugs = collect_sorted_set(
            F.when(F.col("version") == version, F.col("rxe_drug"))
        )
        return F.when(F.size(drugs) > 1, drugs).otherwise(F.array())

    with_new_group = with_edited_group(resolved, changes)
    versions = F.posexplode(F.array("grp", "new_grp")).alias("version", "grp")
    effect = (
        F.when(~has_multiple_names("old_drugs"), "opened")
        .when(~has_multiple_names("new_drugs"), "closed")
        .otherwise("altered")
    )
    return (
        with_new_group.select("patient_id", "rxe_drug", versions)
        .groupBy(*CASE_KEY)
        .agg(
            collect_case_drugs(0).alias("old_drugs"),
            collect_case_drugs(1).alias("new_drugs"),
        )
        .filter(F.col("old_drugs") != F.col("new_drugs"))
        .withColumn("effect", effect)
    )


def duplicate_rx_windowed(resolved: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Return one row per tumbling window, patient and group with multiple names. Supports streaming."""
    return (
        resolved.groupBy(F.window("ts", times.interval(window)), *CASE_KEY)
        .agg(
            collect_sorted_set("rxe_drug").alias("drugs"),
            F.count("*").alias("rx_count"),
        )
        .filter(has_multiple_names())
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *CASE_KEY,
            "drugs",
            "rx_count",
        )
    )


def collect_windowed_evidence(
    resolved: DataFrame, window: timedelta = HOUR
) -> DataFrame:
    """Return the `duplicate_rx_windowed` alerts with their source `message_ids`.

    Ids are collected only for windows with an alert, so high volumes of resends are only counted.
    """
    join_keys = ["window_start", *CASE_KEY]
    alerts = duplicate_rx_windowed(resolved, window).drop("window_end")
    messages = resolved.select(
        times.time_bucket_start("ts", window).alias(join_keys[0]),
        *CASE_KEY,
        "message_id",
    )
    return (
        salted_join(messages, alerts, join_keys)
        .groupBy(*alerts.columns)
        .agg(collect_sorted_set("message_id").alias("message_ids"))
    )


def duplicate_rx_sessions(resolved: DataFrame, gap: timedelta = HOUR) -> DataFrame:
    """Return one row per session with multiple names; inactivity of `gap` or more ends a session.

    Supports streaming, where `streaming.runtime` enables merging sessions before the shuffle.
    """
    if resolved.isStreaming:
        # Spark merges adjacent sessions, but events exactly `gap` apart must be in separate ones.
        session_window = F.session_window(
            "ts", times.interval(gap - timedelta(microseconds=1))
        )
        sessions = resolved.groupBy(*CASE_KEY, session_window).agg(*case_summary_aggs())
    else:
        sessions = _sessionize(resolved, gap)
    alerts = sessions.filter(has_multiple_names())
    return alerts.select(*CASE_KEY, "first_ts", "last_ts", "drugs", "rx_count")


def with_partner(
    resolved: DataFrame, window: timedelta = HOUR, by: tuple[str, ...] = CASE_KEY
) -> DataFrame:
    """Add `partner`: the latest preceding prescription with a different name, if within `window`.

    A prescription that has a partner is a *duplicate*. No pairs are generated: consecutive
    prescriptions with the same name share one candidate, the prescription just before that run.
    """
    return _find_nearest_other_name(
        OrderedGroups.balanced(resolved, by, PRESCRIPTION_ORDER), window, True
    )


def sweep_windows(
    resolved: DataFrame, windows: Sequence[timedelta] = SWEEP_WINDOWS
) -> DataFrame:
    """Count duplicates and affected patients for each window size in `windows`.

    A partner is always the nearest match, so one search with the longest window covers all sizes.
    """
    seconds = F.lit([window // timedelta(seconds=1) for window in windows]).cast(
        "array<bigint>"
    )
    window_seconds = F.explode(seconds).alias("window_seconds")
    duplicates = (
        with_partner(resolved, max(windows))
        .filter(F.isnotnull("partner"))
        .select(
            "patient_id",
            times.micros_between("partner.ts", "ts").alias("gap"),
            window_seconds,
        )
        .filter(F.col("gap") < F.col("window_seconds") * 1_000_000)
    )
    all_windows = resolved.sparkSession.range(1).select(window_seconds)
    return (
        duplicates.unionByName(all_windows, allowMissingColumns=True)
        .groupBy("window_seconds")
        .agg(
            F.count("patient_id").alias("duplicate_count"),
            F.count_distinct("patient_id").alias("duplicate_patients"),
        )
    )


def find_involved_prescriptions(
    resolved: DataFrame, window: timedelta = HOUR
) -> DataFrame:
    """Return prescriptions preceded or followed by a different name within `window`.

    A prescription that matches in both directions appears twice.
    """
    timeline = OrderedGroups.balanced(resolved, CASE_KEY, PRESCRIPTION_ORDER)
    backward, forward = (
        _find_nearest_other_name(timeline, window, look_back)
        for look_back in (True, False)
    )
    return backward.unionByName(forward).filter(F.isnotnull("partner")).drop("partner")


def count_name_switches(resolved: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Count name switches between consecutive prescriptions, in total and within `window`."""
    timeline = OrderedGroups.balanced(resolved, CASE_KEY, PRESCRIPTION_ORDER)
    is_within_window = times.micros_between("previous.ts", "ts") < times.micros(window)
    return (
        timeline.earlier(previous=max_aggregate(_prescription_struct()))
        .rows.filter(F.col("previous.rxe_drug") != F.col("rxe_drug"))
        .withColumns(
            {"from_drug": F.col("previous.rxe_drug"), "to_drug": F.col("rxe_drug")}
        )
        .groupBy("from_drug", "to_drug", "grp")
        .agg(
            F.count("*").alias("switch_count"),
            F.count_distinct("patient_id").alias("patient_count"),
            F.count_if(is_within_window).alias("quick_count"),
        )
    )


def find_early_refills(
    orders: DataFrame, window: timedelta = HOUR, supply_fraction: float = 0.75
) -> DataFrame:
    """Return refills, under any name, issued before `supply_fraction` of the prior supply has elapsed.

    `orders` are resolved prescriptions with their `supply_days`. A repeat within `window` is a
    resend or a duplicate, not a refill.
    """
    prescription = F.struct(*PRESCRIPTION_ORDER, "rxe_drug", "supply_days")
    gap = times.micros_between("previous.ts", "ts")
    days_between = gap / times.micros(DAY)
    return (
        OrderedGroups.balanced(orders, CASE_KEY, PRESCRIPTION_ORDER)
        .earlier(previous=max_aggregate(prescription))
        .rows.filter(gap >= times.micros(window))
        .filter(days_between < F.col("previous.supply_days") * supply_fraction)
        .select(
            "message_id",
            "rxe_no",
            *CASE_KEY,
            "rxe_drug",
            F.col("previous.message_id").alias("previous_message_id"),
            F.col("previous.rxe_drug").alias("previous_drug"),
            "previous.supply_days",
            days_between.alias("days_between"),
        )
    )


def duplicate_rx_pairs(
    resolved: DataFrame, window: timedelta = HOUR, tile_rows: int = 512
) -> DataFrame:
    """Return all prescription pairs per patient and group with different names, within `window`.

    To avoid a full self-join per patient, prescriptions are aggregated into *bursts* by name and
    time bucket (1/60 of the window). Bursts with different names are paired if their time ranges
    are close enough, and only those are expanded to rows, in tiles of about `tile_rows` by
    `tile_rows`. The cost therefore scales with the output size, and even a single patient's pairs
    are distributed across all tasks.
    """
    window_micros = times.micros(window)
    burst_bucket = times.time_bucket("ts", window // _BURSTS_PER_WINDOW)
    burst_key = F.struct(
        times.time_bucket("ts", window).alias("period"),
        burst_bucket.alias("tick"),
        "rxe_drug",
    )
    prescriptions = resolved.select(
        *PRESCRIPTION_ORDER, *CASE_KEY, burst_key.alias("burst")
    )
    bursts = prescriptions.groupBy(*CASE_KEY, "burst").agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"),
    )
    candidates = materialize(
        salted_join(
            prescriptions, _pair_bursts(bursts, window_micros), [*CASE_KEY, "burst"]
        )
    )
    tile_keys = [*CASE_KEY, "pair", "first_tile", "second_tile"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        replicated = candidates.filter(F.col("side") == side).select(
            *CASE_KEY,
            "pair",
            F.pmod(F.hash("message_id", "rxe_no"), F.col(f"{side}_tiles")).alias(
                f"{side}_tile"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)).alias(
                f"{other_side}_tile"
            ),
            F.struct(*PRESCRIPTION_ORDER).alias(side),
        )
        # Repartition explicitly, or Spark would size tasks by the small input, not the join output.
        return replicated.repartition(
            shuffle_partitions(resolved.sparkSession), *tile_keys
        )

    gap = times.micros_between("first.ts", "second.ts")
    return (
        build_join_side("first", "second")
        .join(build_join_side("second", "first"), tile_keys)
        .filter((F.col("first") < F.col("second")) & (gap < window_micros))
        .select(
            F.col("first.message_id").alias("first_message_id"),
            F.col("first.rxe_no").alias("first_rxe_no"),
            F.col("second.message_id").alias("second_message_id"),
            F.col("second.rxe_no").alias("second_rxe_no"),
            *CASE_KEY,
            F.col("pair")[0].rxe_drug.alias("first_drug"),
            F.col("pair")[1].rxe_drug.alias("second_drug"),
            gap.alias("gap_micros"),
        )
    )


def _sessionize(resolved: DataFrame, gap: timedelta) -> DataFrame:
    """Compute `case_summary_aggs` for each session that may have multiple names.

    A time bucket of length `gap` cannot span two sessions, so only one row per bucket is sorted.
    """

    def is_within_gap(start: Column | str, end: Column | str) -> Column:
        return F.coalesce(
            times.micros_between(start, end) < times.micros(gap), F.lit(False)
        )

    case_window = Window.partitionBy(*CASE_KEY).orderBy("period")
    continuation_flags = {
        "continues": is_within_gap(F.lag("last_ts").over(case_window), "first_ts"),
        "is_continued": is_within_gap("last_ts", F.lead("first_ts").over(case_window)),
    }
    return (
        resolved.groupBy(*CASE_KEY, times.time_bucket("ts", gap).alias("period"))
        .agg(*case_summary_aggs())
        .withColumns(continuation_flags)
        .filter(F.col("continues") | F.col("is_continued") | has_multiple_names())
        .withColumn("episode", F.count_if(~F.col("continues")).over(case_window))
        .groupBy(*CASE_KEY, "episode")
        .agg(*merge_summary_aggs())
    )


def _pair_bursts(bursts: DataFrame, window_micros: int) -> DataFrame:
    """Return two rows per candidate `pair` of bursts, one for each `side` and its `burst`."""
    summary = F.struct("burst", "start", "end", "tiles")
    period = F.col("burst.period")
    earlier = bursts.select(*CASE_KEY, period, summary.alias("first"))
    later = bursts.select(
        *CASE_KEY,
        F.explode(F.array(period, period - 1)).alias("period"),
        summary.alias("second"),
    )
    first, second = F.col("first"), F.col("second")
    sides = F.create_map(F.lit("first"), first.burst, F.lit("second"), second.burst)
    return (
        earlier.join(later, [*CASE_KEY, "period"])
        .filter(first.burst.rxe_drug != second.burst.rxe_drug)
        .filter(first.start <= second.end)
        .filter(times.micros_between(first.end, second.start) < window_micros)
        .select(
            *CASE_KEY,
            F.explode(sides).alias("side", "burst"),
            F.array(first.burst, second.burst).alias("pair"),
            first.tiles.alias("first_tiles"),
            second.tiles.alias("second_tiles"),
        )
    )


def _prescription_struct() -> Column:
    return F.struct(*PRESCRIPTION_ORDER, "rxe_drug")


def _find_nearest_other_name(
    timeline: OrderedGroups, window: timedelta, look_back: bool
) -> DataFrame:
    candidates = timeline.with_nearest_other("partner", "rxe_drug", look_back)
    is_within_window = F.abs(times.micros_between("partner.ts", "ts")) < times.micros(
        window
    )
    return candidates.withColumn("partner", F.when(is_within_window, F.col("partner")))
