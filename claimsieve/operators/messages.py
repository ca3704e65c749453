"""Parse topic records into message text, segments, fields and prescriptions.

Nearly all of these are narrow transformations that work on both batch and streaming DataFrames.
They return more columns than most callers need; Spark prunes those that are not selected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import hl7

# Message-level columns and their HL7 field addresses.
HEADER_FIELDS = {
    "sender": "MSH-4.1",
    "message_type": "MSH-9.1",
    "control_id": "MSH-10",
    "hl7_version": "MSH-12.1",
    "patient_id": "PID-2.1",
    "patient_id_internal": "PID-3.1",
    "family_name": "PID-5.1",
    "given_name": "PID-5.2",
    "birth_text": "PID-7",
    "sex": "PID-8",
    "town": "PID-11.3",
    "doctor_id": "PV1-7.1",
    "earlier_patient_id": "MRG-1.1",
}

RECORD_COLUMNS = ("message_id", "rxe_no", "ts", "patient_id", "rxe_drug")
QUARANTINE_COLUMNS = ("message_id", "ts", "reason", "message_type", "raw", "msg_value")

# Maps each observation unit to its metric unit and conversion factor.
METRIC_UNITS = {
    "cm": ("cm", 1.0),
    "in": ("cm", 2.54),
    "kg": ("kg", 1.0),
    "lb": ("kg", 0.45359237),
}


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Drop records with a null payload."""
    return records.filter(F.col("msg_value").isNotNull())


def decode_messages(records: DataFrame) -> DataFrame:
    """Return `message_id`, `ts` and the decoded text `raw` for each message."""
    raw = hl7.decode_payload("msg_value").alias("raw")
    return drop_tombstones(records).select("message_id", "ts", raw)


def strip_message_delimiters(records: DataFrame) -> DataFrame:
    """Strip the delimiters from each message and count how many were removed."""
    stripped = decode_messages(records).withColumn(
        "stripped", hl7.strip_delimiters("raw")
    )
    removed_count = F.octet_length("raw") - F.octet_length("stripped")
    return stripped.select(
        "message_id", "stripped", removed_count.alias("removed_count")
    )


def header_value(name: str) -> Column:
    """Extract the named `HEADER_FIELDS` column from the message `text`."""
    return hl7.value("text", HEADER_FIELDS[name]).alias(name)


def pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap expensive `columns` in a generator to block predicate pushdown.

    Spark pushes a filter through a projection by inlining the projected expressions, which
    evaluates them twice. It cannot do so through a generator, even one that yields a single row.
    """
    return F.inline(F.array(F.struct(*columns)))


def parse_messages(records: DataFrame, *header_fields: str) -> DataFrame:
    """Add `text` and the requested `HEADER_FIELDS` columns; all are null for a tombstone."""
    decoded = records.withColumn("text", hl7.decode_payload("msg_value"))
    return decoded.select(
        *records.columns, pushdown_barrier("text", *map(header_value, header_fields))
    )


def parse_patient_messages(records: DataFrame, *header_fields: str) -> DataFrame:
    """Parse messages and keep those that have a `patient_id`."""
    parsed = parse_messages(drop_tombstones(records), "patient_id", *header_fields)
    return parsed.filter(F.col("patient_id").isNotNull())


def explode_with_position(
    df: DataFrame, items: Column, position_col: str, item_col: str
) -> DataFrame:
    """Explode `items` with 1-based positions. A null or empty array yields nulls for both."""
    exploded = df.select("*", F.posexplode_outer(items).alias(position_col, item_col))
    return exploded.withColumn(position_col, F.col(position_col) + 1)


def explode_segments(
    parsed: DataFrame, position_col: str, **arrays: Column
) -> DataFrame:
    """Explode to one row per segment, numbered from 1, with a column per `hl7.values` array.

    The first array determines the segment count. Messages without segments are kept, with nulls.
    """
    (first_name, first_array), *other_arrays = arrays.items()
    df = explode_with_position(
        parsed.withColumns(dict(other_arrays)), first_array, position_col, "_entry"
    )
    segment_values = {
        name: hl7.joined(F.get(name, F.col(position_col) - 1))
        for name, _ in other_arrays
    }
    df = df.select("*", pushdown_barrier(hl7.joined("_entry").alias(first_name)))
    return df.withColumns(segment_values).drop("_entry")


def explode_drugs(parsed: DataFrame, **addresses: str) -> DataFrame:
    """Explode to one row per prescription, with `rxe_no`, `rxe_drug` and the given RXE fields."""
    arrays = {name: hl7.values("text", address) for name, address in addresses.items()}
    orders = explode_segments(
        parsed, "rxe_no", rxe_drug=hl7.extract_drugs("text"), **arrays
    )
    return orders.filter(F.col("rxe_drug").isNotNull())


def parse_prescriptions(records: DataFrame) -> DataFrame:
    """Return one row per prescription: an RXE segment with a drug, in a message with a patient."""
    return extract_prescriptions(parse_patient_messages(records))


def extract_prescriptions(parsed: DataFrame) -> DataFrame:
    """Return one row per RXE segment that names a drug, from parsed messages with `patient_id`."""
    messages = parsed.select(
        "*", header_value("patient_id_internal"), header_value("doctor_id")
    )
    orders = explode_drugs(
        messages, drug_code="RXE-2.1", drug_text="RXE-2.2", quantity="RXE-10"
    )
    return orders.select(
        "message_id",
        "rxe_no",
        "ts",
        "patient_id",
        "patient_id_internal",
        "doctor_id",
        "rxe_drug",
        hl7.extract_brand("drug_text").alias("rxe_brand"),
        "drug_code",
        hl7.parse_number("quantity").alias("quantity"),
    )


def validate_messages(records: DataFrame, *header_fields: str) -> DataFrame:
    """Parse records and add a rejection `reason`, which is null if they yield a prescription.

    For valid records, the `drugs` array holds the result of `hl7.extract_drugs`.
    """
    missing_patient = F.col("patient_id").isNull()
    reason = (
        F.when(F.col("msg_value").isNull(), "tombstone")
        .when(missing_patient & (hl7.count_segments("text") == 0), "no_segments")
        .when(missing_patient & (hl7.count_segments("text", "PID") == 0), "no_pid")
        .when(missing_patient, "no_patient")
        .when(F.size("drugs") == 0, "no_rxe")
        .when(F.array_max("drugs") == "", "no_drug")
    )
    return (
        parse_messages(records, "patient_id", *header_fields)
        .withColumn("drugs", hl7.extract_drugs("text"))
        .select("*", pushdown_barrier(reason.alias("reason")))
        .withColumn("drugs", F.when(F.col("reason").isNull(), F.col("drugs")))
    )


def hl7_quarantine(records: DataFrame) -> DataFrame:
    """Return records that yield no prescription, with the reason, decoded text and payload."""
    return _with_text(validate_messages(records).dropna(subset="reason")).select(
        *QUARANTINE_COLUMNS
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Classify records in a single pass; see `filter_accepted` and `filter_rejected`.

    Each prescription yields a row with `outcome` "accepted". A message without any yields one row
    with `outcome` "quarantined" and the `QUARANTINE_COLUMNS`. Tombstones are skipped.
    """
    is_valid = F.col("reason").isNull()
    validated = validate_messages(drop_tombstones(records))
    classified = explode_segments(validated, "rxe_no", rxe_drug=F.col("drugs")).select(
        *RECORD_COLUMNS,
        F.when(is_valid, "accepted").otherwise("quarantined").alias("outcome"),
        "reason",
        F.when(~is_valid, F.col("msg_value")).alias("msg_value"),
    )
    return _with_text(classified.filter(~is_valid | F.col("rxe_drug").isNotNull()))


def filter_accepted(classified: DataFrame) -> DataFrame:
    """Return the accepted prescriptions from the output of `classify_records`."""
    return classified.filter(F.col("outcome") == "accepted").select(*RECORD_COLUMNS)


def filter_rejected(classified: DataFrame) -> DataFrame:
    """Return the quarantined rows from the output of `classify_records`."""
    return classified.filter(F.col("outcome") == "quarantined").select(
        *QUARANTINE_COLUMNS
    )


def parse_segments(records: DataFrame) -> DataFrame:
    """Return one row per segment, numbered within its message and among segments of the same id."""
    segment_texts = F.array_remove(F.split(hl7.extract_body("text"), "\r"), "")
    ids = F.transform("texts", lambda text: F.substring(text, 1, 3))
    # After sorting by id and number, the occurrence is the offset from the first segment of that id.
    id_positions = F.arrays_zip(
        ids.alias("id"), F.sequence(F.lit(1), F.size("texts")).alias("number")
    )
    messages = (
        parse_messages(drop_tombstones(records))
        .select("message_id", pushdown_barrier(segment_texts.alias("texts")))
        .filter(F.size("texts") > 0)
        .withColumn("by_id", F.sort_array(id_positions))
        .withColumn("sorted_ids", F.col("by_id.id"))
    )
    occurrence = (
        F.col("place") - F.array_position("sorted_ids", F.col("segment.id")) + 1
    )
    return explode_with_position(messages, F.col("by_id"), "place", "segment").select(
        "message_id",
        F.col("segment.number").alias("segment_no"),
        F.col("segment.id").alias("segment_id"),
        occurrence.cast("int").alias("occurrence"),
        F.element_at("texts", F.col("segment.number")).alias("segment_text"),
    )


def parse_fields(records: DataFrame) -> DataFrame:
    """Return one row per non-empty subcomponent, with its full address and unescaped content."""
    is_header = F.col("segment_id") == "MSH"
    # MSH-1 and MSH-2 declare the delimiters, so they are neither split nor unescaped.
    is_delimiter_field = is_header & (F.col("field_no") <= 2)
    content = F.col("content")

    def explode_level(df: DataFrame, parts: Column, position_col: str) -> DataFrame:
        exploded = explode_with_position(df, parts, position_col, "piece").filter(
            F.col("piece") != ""
        )
        return exploded.drop("content").withColumnRenamed("piece", "content")

    segments = F.posexplode(F.split(hl7.extract_body("text"), "\r"))
    df = (
        parse_messages(drop_tombstones(records))
        .select("message_id", segments.alias("segment_no", "content"))
        .filter(F.col("segment_no") > 0)
        .withColumn("segment_id", F.substring(content, 1, 3))
    )
    fields = F.split(F.substr(content, F.lit(5)), r"\|")
    fields = F.when(is_header, F.array_prepend(fields, "|")).otherwise(fields)
    df = explode_level(df, fields, "field_no")
    for level, delimiter in (
        ("repetition", "~"),
        ("component", "^"),
        ("subcomponent", "&"),
    ):
        needs_split = content.contains(delimiter) & ~is_delimiter_field
        parts = F.when(needs_split, F.split(content, f"\\{delimiter}")).otherwise(
            F.array(content)
        )
        df = explode_level(df, parts, f"{level}_no")
    return df.withColumn(
        "content", F.when(is_delimiter_field, content).otherwise(hl7.unescape(content))
    )


def parse_order_details(records: DataFrame) -> DataFrame:
    """Parse each prescription's dose, quantity and timing, its preceding ORC and following RXR."""

    def get_order_field(address: str) -> Column:
        return hl7.extract_body_value("order", address)

    # Splitting the body at each RXE yields one chunk per order, plus one before the first order.
    delimited_body = F.replace(
        hl7.extract_body("text"), F.lit("\rRXE|"), F.lit("\nRXE|")
    )
    messages = parse_patient_messages(records).withColumn(
        "stretches", F.split(delimited_body, "\n")
    )
    orders = explode_drugs(messages).withColumn("order", F.get("stretches", "rxe_no"))
    control_codes = hl7.values(F.get("stretches", F.col("rxe_no") - 1), "ORC-1")
    return orders.select(
        "message_id",
        "rxe_no",
        get_order_field("RXE-2.1").alias("drug_code"),
        hl7.parse_number(get_order_field("RXE-3")).alias("dose"),
        get_order_field("RXE-5.1").alias("dose_unit"),
        hl7.parse_number(get_order_field("RXE-10")).alias("quantity"),
        get_order_field("RXE-1.2.1").alias("frequency"),
        hl7.split_comma_list(get_order_field("RXE-1.2.2")).alias("give_times"),
        hl7.parse_local_timestamp(get_order_field("RXE-1.4")).alias("start_at"),
        hl7.joined(F.try_element_at(control_codes, F.lit(-1))).alias("order_control"),
        get_order_field("RXR-1.2").alias("route"),
    )


def compute_supply_days(records: DataFrame) -> DataFrame:
    """Compute `supply_days` for each prescription, assuming one unit per administration time.

    The value is null for a drug that is taken as needed. Byte-identical resends add no supply, so
    messages are deduplicated to the earliest copy, which requires a shuffle.
    """
    messages = parse_patient_messages(records).withColumn(
        "digest", F.unhex(F.sha2("msg_value", 256))
    )
    orders = explode_drugs(messages, quantity="RXE-10", times="RXE-1.2.2")
    days = F.try_divide(
        hl7.parse_number("quantity"), F.size(hl7.split_comma_list("times"))
    )
    return (
        orders.groupBy(
            "digest", "rxe_no", "patient_id", "rxe_drug", days.alias("supply_days")
        )
        .agg(F.min(F.struct("ts", "message_id")).alias("first"))
        .select(
            "first.message_id",
            "rxe_no",
            "first.ts",
            "patient_id",
            "rxe_drug",
            "supply_days",
        )
    )


def parse_observations(records: DataFrame) -> DataFrame:
    """Return one row per OBX segment of a patient message, adding metric lengths and weights."""
    addresses = {"obs_code": "OBX-3.1", "obs_text": "OBX-5", "obs_unit": "OBX-6.1"}
    arrays = {name: hl7.values("text", address) for name, address in addresses.items()}
    observations = (
        explode_segments(parse_patient_messages(records), "obx_no", **arrays)
        .filter(F.col("obx_no").isNotNull())
        .select("message_id", "obx_no", "patient_id", "ts", *addresses)
    )
    unit = F.col("obs_unit")
    factor = F.coalesce(
        *[F.when(unit == name, target[1]) for name, target in METRIC_UNITS.items()]
    )
    metric_unit = F.coalesce(
        *[F.when(unit == name, target[0]) for name, target in METRIC_UNITS.items()]
    )
    converted = observations.withColumn(
        "metric_value", hl7.parse_number("obs_text") * factor
    )
    return converted.withColumn(
        "metric_unit", F.when(F.isnotnull("metric_value"), metric_unit)
    )


def _with_text(df: DataFrame) -> DataFrame:
    decoded = df.withColumn("raw", hl7.decode_payload("msg_value"))
    return decoded.withColumn(
        "message_type", hl7.value("raw", HEADER_FIELDS["message_type"])
    )
