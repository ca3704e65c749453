"""Test data builders. All patients, doctors, claims and messages are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimsieve.schemas import TABLES

START = datetime(2024, 3, 1, tzinfo=UTC)
INPUT_TABLES = [
    name for name in TABLES if name not in ("prescriptions", "message_records")
]


def timestamp_at(minutes: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from 2024-03-01 00:00 UTC."""
    return START + timedelta(minutes=minutes, **more)


def make_claim_rows(amounts: Iterable, patient_id: int = 1) -> list[tuple]:
    """Build one claim row per amount, with IDs starting at 1 and timestamps one minute apart."""
    return [
        (
            claim_id,
            patient_id,
            None if amount is None else Decimal(str(amount)),
            timestamp_at(claim_id),
        )
        for claim_id, amount in enumerate(amounts, 1)
    ]


def make_message(
    patient_id: str, *drugs: str, doctor: str = "", more: Sequence[str] = ()
) -> str:
    """Build an HL7 pharmacy order message with one RXE segment per drug."""
    header = "MSH|^~\\&|APP|Test Clinic|||20240301000000||RDE|1|P|2.3"
    rxe_segments = [
        f"RXE|1^BID&0800,2000|100^{drug} 5MG TAB(BRAND)|5||MG|TAB||||30"
        for drug in drugs
    ]
    return "\r".join(
        [header, f"PID||{patient_id}|7", f"PV1|||||||{doctor}", *more, *rxe_segments]
    )


def make_message_row(message_id: int, ts: datetime, text: str | bytes | None) -> tuple:
    """Build a row for the `hl7_messages` table."""
    payload = text.encode() if isinstance(text, str) else text
    return message_id, "hl7", message_id % 3, ts, None, payload


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema of `table_name`, padding short rows with nulls."""
    schema = to_arrow_schema(TABLES[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_rows(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for table_name in INPUT_TABLES:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
