"""Input and output resolution for a single job run."""

import logging
from contextlib import suppress
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from claimsieve.operators import identities, messages
from claimsieve.operators.synonyms import resolve_synonyms, build_synonym_dim
from claimsieve.schemas import (
    PRESCRIPTIONS,
    TABLES,
    float_claims_schema,
    enforce_schema,
)
from claimsieve.session import hadoop_path, materialize, new_scratch_path
from claimsieve.settings import Settings, SettingsError
from claimsieve.sources import database, folders, kafka
from claimsieve.sources.stores import (
    ClaimsStore,
    DatabaseClaimsStore,
    FolderClaimsStore,
    Outbox,
)
from claimsieve.sources.tables import BucketedTable

log = logging.getLogger(__name__)


class Workspace:
    """Resolves a job's input sources and output paths.

    Inputs are read from `<data_dir>/<name>.parquet` unless the settings specify another path, the
    claims database or a Kafka topic. Outputs are written to `<output_dir>/<name>`; without an
    `output_dir`, each run gets a new directory in the shared scratch space. `followed` maps each
    input opened as a stream to its source.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, settings: Settings):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.followed: dict[str, str] = {}

    def table(self, name: str) -> DataFrame:
        """Read a snapshot of an input, validated against its declared schema."""
        if self.is_on_kafka(name):
            return materialize(
                kafka.read_messages_kafka(self.spark, self.settings.topic)
            )
        if self._is_in_database(name):
            return materialize(
                database.read_claims_jdbc(self.spark, self.settings.database)
            )
        is_overridden = name in self.settings.inputs
        if (
            name == "drug_synonyms"
            and self.settings.starter_dictionary
            and not is_overridden
        ):
            return build_synonym_dim(self.spark)
        return enforce_schema(self._files(name), TABLES[name], name)

    def record_times(self) -> DataFrame:
        """Read message metadata only, to avoid materializing keys and values from Kafka."""
        if self.is_on_kafka("hl7_messages"):
            records_df = kafka.read_messages_kafka(self.spark, self.settings.topic)
            return materialize(records_df.drop("msg_key", "msg_value"))
        return self.table("hl7_messages").drop("msg_key", "msg_value")

    def float_claims(self) -> DataFrame:
        """Read the claims, allowing floating-point amounts if `float_amounts` is set."""
        if not self.settings.float_amounts:
            return self.table("claims")
        if self._is_in_database("claims"):
            schema = float_claims_schema(
                database.read_table_schema(self.spark, self.settings.database)
            )
            return materialize(
                database.read_claims_jdbc(self.spark, self.settings.database, schema)
            )
        claims_df = self._files("claims")
        return enforce_schema(
            claims_df, float_claims_schema(claims_df.schema), "claims"
        )

    def current_version(self, name: str) -> DataFrame | None:
        """Read the current version of an input.

        Return None unless the input points to the root of another job's versioned output.
        """
        if path := self.settings.inputs.get(name):
            if (bucketed := BucketedTable(self.spark, path, TABLES[name])).exists:
                return bucketed.read()
            table = folders.VersionedTable(self.spark, path, TABLES[name])
            if version := table.version():
                return self.spark.read.parquet(table.folder(version))
        return None

    def stream(self, name: str) -> DataFrame:
        """Open an input as a Kafka or file stream, starting from its earliest record."""
        settings = self.settings
        if self.is_on_kafka(name):
            self.followed[name] = f"the topic {settings.topic.name}"
            limit = settings.stream.records_per_batch
            return kafka.stream_messages_kafka(self.spark, settings.topic, limit)
        if self._is_in_database(name):
            raise SettingsError(
                "run claims_database_stream, and name its log as inputs.claims"
            )
        if self.current_version(name) is not None:
            raise SettingsError(
                f"inputs.{name} is replaced by versions and cannot be followed"
            )
        path = self._input_path(name)
        # A directory with no files yet has no schema to validate.
        with suppress(AnalysisException):
            enforce_schema(self.spark.read.parquet(path), TABLES[name], name)
        file_system, location = hadoop_path(self.spark, path)
        self.followed[name] = file_system.makeQualified(location).toString()
        if file_system.isFile(location):
            # The file source requires a directory or a glob, so express a single file as a glob.
            path = f"{location.getParent()}/{{{location.getName()}}}"
        # By default Spark skips files modified more than a week before the newest one.
        reader = self.spark.readStream.schema(TABLES[name]).option(
            "maxFileAge", "36500d"
        )
        if settings.stream.files_per_batch:
            reader = reader.option(
                "maxFilesPerTrigger", settings.stream.files_per_batch
            )
        return reader.parquet(path)

    def prescriptions(self) -> DataFrame:
        """Return resolved prescriptions, including recovered ones if recovery is enabled."""
        return self.with_recovered(self.regular_prescriptions())

    def with_recovered(self, resolved_df: DataFrame) -> DataFrame:
        """Union `resolved_df` with `recovered_prescriptions` if `recover_prescriptions` is set."""
        if not self.settings.recover_prescriptions:
            return resolved_df
        return resolved_df.unionByName(
            self.recovered_prescriptions().select(*resolved_df.columns)
        )

    def regular_prescriptions(self) -> DataFrame:
        """Return prescriptions from messages that identify a patient.

        Read `inputs.prescriptions` if configured; otherwise parse the messages.
        """
        if "prescriptions" in self.settings.inputs:
            return self.table("prescriptions")
        return self.parsed_prescriptions()

    def recovered_prescriptions(self) -> DataFrame:
        """Return prescriptions recovered from messages that do not identify a patient.

        Read `inputs.recovered_prescriptions` if configured; otherwise recompute them.
        """
        if "recovered_prescriptions" in self.settings.inputs:
            return self.spark.read.parquet(
                self.settings.inputs["recovered_prescriptions"]
            )
        recovered_df = identities.recovered_prescriptions(self.table("hl7_messages"))
        return resolve_synonyms(recovered_df, self.table("drug_synonyms"))

    def parsed_prescriptions(self) -> DataFrame:
        """Parse prescriptions from the messages and resolve their drug synonyms."""
        records_df = messages.parse_prescriptions(self.table("hl7_messages"))
        return resolve_synonyms(records_df, self.table("drug_synonyms")).select(
            *PRESCRIPTIONS.names
        )

    def record_stream(self) -> DataFrame:
        """Stream prescriptions from `inputs.message_records`, or parse them from the messages."""
        if "message_records" in self.settings.inputs:
            return messages.filter_accepted(self.stream("message_records"))
        return messages.parse_prescriptions(self.stream("hl7_messages")).select(
            *messages.RECORD_COLUMNS
        )

    def prescription_stream(self) -> DataFrame:
        """Resolve `record_stream` against a snapshot of the drug synonyms taken at startup."""
        return resolve_synonyms(self.record_stream(), self.table("drug_synonyms"))

    def stored_prescriptions(self, *columns: str) -> DataFrame:
        """Select `columns` from `prescriptions`, materializing as needed to avoid reparsing."""
        df = self.prescriptions().select(*columns)
        is_stored = "prescriptions" in self.settings.inputs
        return (
            df
            if is_stored and not self.settings.recover_prescriptions
            else materialize(df)
        )

    def is_on_kafka(self, name: str) -> bool:
        """Return whether an input is read from Kafka, where ids are ordered only per partition."""
        is_overridden = name in self.settings.inputs
        return (
            name == "hl7_messages"
            and bool(self.settings.topic.servers)
            and not is_overridden
        )

    def output(self, name: str) -> str:
        """Return the path of the named output."""
        return self.settings.outputs.get(name) or f"{self._output_dir}/{name}"

    def claims_store(self, start_empty: bool = False) -> ClaimsStore:
        """Return the database store if configured, otherwise a file store at `claims_store`.

        The file store is seeded with the claims unless `start_empty` is set.
        """
        if self.settings.database:
            return DatabaseClaimsStore(self.spark, self.settings.database)
        initial_df = None if start_empty else self.table("claims")
        return FolderClaimsStore(self.spark, self.output("claims_store"), initial_df)

    def outbox(self) -> Outbox:
        """Return the outbox used to publish messages."""
        return Outbox(
            self.spark, self.output("published_messages"), self.settings.topic
        )

    @cached_property
    def _output_dir(self) -> str:
        output_dir = self.settings.output_dir or new_scratch_path(self.spark, "output")
        log.info("Outputs go to %s", output_dir)
        return output_dir

    def _is_in_database(self, name: str) -> bool:
        is_overridden = name in self.settings.inputs
        return name == "claims" and bool(self.settings.database) and not is_overridden

    def _files(self, name: str) -> DataFrame:
        current_df = self.current_version(name)
        return (
            self.spark.read.parquet(self._input_path(name))
            if current_df is None
            else current_df
        )

    def _input_path(self, name: str) -> str:
        if name in self.settings.inputs:
            return self.settings.inputs[name]
        if not self.data_dir:
            raise SettingsError(f"give a data folder or set inputs.{name}")
        path = f"{self.data_dir}/{name}.parquet"
        if not folders.exists(self.spark, path):
            raise SettingsError(f"there is no table {path}")
        return path
