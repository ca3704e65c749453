"""The claims store and the message outbox. Writes to both are idempotent."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from claimsieve.schemas import CLAIMS, PUBLISHED_RECORDS
from claimsieve.session import materialize
from claimsieve.settings import DatabaseSettings, TopicSettings
from claimsieve.sources import database, kafka
from claimsieve.sources.tables import KeyedTable


class ClaimsStore(Protocol):
    """Storage interface for claims keyed by id."""

    def read(self) -> DataFrame:
        """Read all claims."""

    def holding(self, ids: DataFrame) -> DataFrame:
        """Return a snapshot of the claims matching the materialized `ids`, without a full scan."""

    def append(self, claims: DataFrame) -> None:
        """Insert the claims whose id is not already stored. `claims` must be unique by id."""

    def merge(self, claims: DataFrame) -> None:
        """Atomically upsert `claims` by id."""


class FolderClaimsStore:
    """A file-based `ClaimsStore`. A new store is seeded with `initial`, if provided."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self._table = KeyedTable(spark, path, CLAIMS, "id")
        if not self._table.ranges.exists:
            self._table.merge(self._table.read() if initial is None else initial)

    def read(self) -> DataFrame:
        return self._table.read()

    def holding(self, ids: DataFrame) -> DataFrame:
        return materialize(self._table.holding(ids))

    def append(self, claims: DataFrame) -> None:
        self._table.append(claims)

    def merge(self, claims: DataFrame) -> None:
        self._table.merge(claims)


class DatabaseClaimsStore:
    """A `ClaimsStore` backed by the claims table of a database."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self._spark, self._settings = spark, settings

    def read(self) -> DataFrame:
        return database.read_claims_jdbc(self._spark, self._settings)

    def holding(self, ids: DataFrame) -> DataFrame:
        return database.find_claims_jdbc(ids, self._settings)

    def append(self, claims: DataFrame) -> None:
        database.append_claims_jdbc(claims, self._settings)

    def merge(self, claims: DataFrame) -> None:
        database.merge_claims_jdbc(claims, self._settings)


class Outbox:
    """Publishes one record per order to a file-based table, and to Kafka if servers are configured.

    The table tracks published orders. Records are appended only after Kafka acknowledges them, so
    delivery is at-least-once: a crash between the writes can duplicate a record on Kafka but never
    lose one.
    """

    def __init__(self, spark: SparkSession, path: str, topic: TopicSettings):
        self._published = KeyedTable(spark, path, PUBLISHED_RECORDS, "order_id")
        self._topic = topic

    def read(self) -> DataFrame:
        """Read all published records."""
        return self._published.read()

    def publish(self, records: DataFrame) -> None:
        """Publish `records`, skipping any already published. They must be unique by `order_id`."""
        if self._topic.servers:
            records = materialize(self._published.lacking(records))
            kafka.write_messages_kafka(records, self._topic)
        self._published.append(records)
