"""Schema definitions for input and stored tables, and source schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(38, 18)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampType()
_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CLAIMS = _schema(id=_ID, patient_id=_ID, amount=MONEY, created_at=_TIME)
CLAIM_LOG = StructType(
    [
        *CLAIMS,
        *_schema(claim_count=LongType(), bound=DoubleType(), above_bound=BooleanType()),
    ]
)
CLAIM_SCORES = _schema(id=_ID, patient_id=_ID, amount=MONEY, score=DoubleType())
CLAIM_ORIGINS = _schema(id=_ID, submission_id=_ID)
ORIGINAL_VALUES = _schema(id=_ID, patient_id=_ID, amount=MONEY)
GROUP_POSITIONS = _schema(
    topic=_TEXT, partition_no=IntegerType(), read_count=LongType(), last_message_id=_ID
)
THRESHOLD = _schema(threshold=MONEY)
PUBLISHED_RECORDS = _schema(
    order_id=_ID, topic=_TEXT, msg_key=BinaryType(), msg_value=BinaryType()
)
PRESCRIPTIONS = _schema(
    message_id=_ID,
    rxe_no=IntegerType(),
    ts=_TIME,
    patient_id=_TEXT,
    rxe_drug=_TEXT,
    grp=_TEXT,
    is_listed=BooleanType(),
    doctor_id=_TEXT,
    drug_code=_TEXT,
    quantity=DoubleType(),
)
WINDOW_CASES = _schema(
    window_start=_TIME,
    patient_id=_TEXT,
    grp=_TEXT,
    last_ts=_TIME,
    drugs=ArrayType(_TEXT),
    rx_count=LongType(),
)
PARTNER_ALERTS = _schema(
    message_id=_ID,
    rxe_no=IntegerType(),
    patient_id=_TEXT,
    grp=_TEXT,
    rxe_drug=_TEXT,
    partner_message_id=_ID,
    partner_rxe_no=IntegerType(),
    partner_drug=_TEXT,
)

# Input schemas, keyed by the table name that jobs use.
TABLES = {
    "claims": CLAIMS,
    "prescriptions": PRESCRIPTIONS,
    "claim_submissions": _schema(
        submission_id=_ID, sent_at=_TIME, claim_id=_ID, patient_id=_ID, amount=MONEY
    ),
    "claim_reviews": _schema(
        review_id=_ID, claim_id=_ID, reviewed_at=_TIME, is_fraud=BooleanType()
    ),
    "hl7_messages": _schema(
        message_id=_ID,
        topic=_TEXT,
        partition_no=IntegerType(),
        ts=_TIME,
        msg_key=BinaryType(),
        msg_value=BinaryType(),
    ),
    "message_records": _schema(
        message_id=_ID,
        rxe_no=IntegerType(),
        ts=_TIME,
        patient_id=_TEXT,
        rxe_drug=_TEXT,
        outcome=_TEXT,
    ),
    "drug_synonyms": _schema(idx=_ID, drug_name=_TEXT, grp=_TEXT),
    "synonym_changes": _schema(
        change_id=_ID, changed_at=_TIME, change_kind=_TEXT, drug_name=_TEXT, grp=_TEXT
    ),
    "rx_orders": _schema(
        order_id=_ID,
        ordered_at=_TIME,
        patient_id=_ID,
        drug_name=_TEXT,
        template_id=_ID,
        amount=MONEY,
    ),
    "message_templates": _schema(template_id=_ID, template_text=_TEXT),
}


class SchemaError(ValueError):
    """Raised when a required source column is missing or cannot be safely cast."""


def enforce_schema(
    df: DataFrame, expected_schema: StructType, source: str
) -> DataFrame:
    """Project `df` to the column order, names and types of `expected_schema`.

    Names are matched case-insensitively because databases fold identifier case. Narrower integers
    and decimals are upcast; any other mismatch raises `SchemaError` before any rows are read.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in source_types:
            errors.append(f"{field.name} is missing")
        elif not _can_upcast(source_types[field.name], field.dataType):
            actual = source_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df.to(expected_schema)


def float_claims_schema(source_schema: StructType) -> StructType:
    """Return the `CLAIMS` schema, keeping the source's `amount` type if it is float or double."""
    column_types = {field.name: field.dataType for field in CLAIMS}
    for field in source_schema:
        if field.name.lower() == "amount" and field.dataType in (
            FloatType(),
            DoubleType(),
        ):
            column_types["amount"] = field.dataType
    return _schema(**column_types)


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    if actual in _INTEGER_TYPES and expected in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(actual) <= _INTEGER_TYPES.index(expected)
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    return actual == expected
