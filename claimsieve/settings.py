"""Job settings, loaded from a TOML file and `name=value` overrides."""

import math
import os
import re
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields, is_dataclass
from datetime import date, timedelta
from types import UnionType
from typing import Any, get_args, get_origin

PASSWORD_ENV_VAR = "CLAIMSIEVE_DATABASE_PASSWORD"

_GROUP_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
_DURATION_PATTERN = re.compile(
    r"(\d+(?:\.\d+)?) *(millisecond|second|minute|hour|day|week)s?"
)


class SettingsError(ValueError):
    """Raised when a setting is unknown, missing or invalid."""


@dataclass(frozen=True)
class DatabaseSettings:
    """Claims database settings. `url` overrides the PostgreSQL URL built from host, port and name."""

    password: str = field(repr=False)
    user: str = "postgres"
    host: str = "localhost"
    port: int = 5432
    name: str = "claimsdb"
    url: str | None = None
    table: str = "claims"
    fetch_size: int = 1024
    batch_size: int = 1000
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if min(self.fetch_size, self.batch_size, self.connections) < 1:
            raise SettingsError(
                "fetch_size, batch_size and connections must be at least 1"
            )


@dataclass(frozen=True)
class TopicSettings:
    """Kafka topic settings. If `servers` is unset, file-based storage is used instead of Kafka.

    `group` is the job's consumer group id.
    """

    servers: str | None = None
    name: str = "hl7"
    group: str | None = None
    retries: int = 3
    linger_ms: int = 3
    compression: str = "snappy"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.group is not None and not _GROUP_NAME_PATTERN.fullmatch(self.group):
            raise SettingsError(
                f"topic.group must be like {_GROUP_NAME_PATTERN.pattern}"
            )


@dataclass(frozen=True)
class StreamSettings:
    """Streaming query settings.

    A stream stops once it has processed all available input. With `follow`, it polls every
    `interval`, indefinitely or until `stop_after`. `final` marks the input as complete, which
    closes all open windows; if unset, it defaults to true for runs that cannot be resumed because
    they have no `output_dir`. A timestamp more than `max_leap` ahead of the others is treated as
    clock skew: the row is kept but does not close any window.
    """

    follow: bool = False
    interval: timedelta = timedelta(seconds=2)
    stop_after: timedelta | None = None
    final: bool | None = None
    lateness: timedelta = timedelta(days=7)
    cutoff_lateness: timedelta = timedelta(minutes=10)
    max_leap: timedelta = timedelta(days=30)
    files_per_batch: int | None = None
    records_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.follow and self.final:
            raise SettingsError(
                "a stream cannot both follow its input and treat it as final"
            )
        if self.max_leap < timedelta(seconds=1):
            raise SettingsError("max_leap must be at least one second")
        batch_sizes = self.files_per_batch, self.records_per_batch
        if any(size is not None and size < 1 for size in batch_sizes):
            raise SettingsError(
                "files_per_batch and records_per_batch must be at least 1"
            )


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration. The README describes each setting."""

    k: float = 1.0
    window: timedelta = timedelta(hours=1)
    days: tuple[date | None, ...] | None = None
    previous_report_day: date = date(2024, 4, 1)
    holdout_from: date = date(2024, 6, 1)
    single_file: bool = False
    feed_mode: str = "kd"
    starter_dictionary: bool = False
    float_amounts: bool = False
    recover_prescriptions: bool = False
    inputs: Mapping[str, str] = field(default_factory=dict)
    output_dir: str | None = None
    outputs: Mapping[str, str] = field(default_factory=dict)
    database: DatabaseSettings | None = None
    topic: TopicSettings = field(default_factory=TopicSettings)
    stream: StreamSettings = field(default_factory=StreamSettings)

    def __post_init__(self) -> None:
        if not math.isfinite(self.k):
            raise SettingsError(f"k must be a number, not {self.k}")
        if self.feed_mode not in ("k", "d", "kd"):
            raise SettingsError(f"feed_mode must be k, d or kd, not {self.feed_mode!r}")
        if self.window < timedelta(seconds=1):
            raise SettingsError("window must be at least one second")

    @property
    def input_is_final(self) -> bool:
        """Whether streams close all open windows once caught up; see `StreamSettings`."""
        if self.stream.final is not None:
            return self.stream.final
        can_resume = self.output_dir is not None or "checkpoints" in self.outputs
        return not (can_resume or self.stream.follow)


DEFAULTS = Settings()


def load_settings(path: str | None = None, overrides: Iterable[str] = ()) -> Settings:
    """Load settings from a TOML file, then apply overrides such as `stream.lateness=2 hours`."""
    config = _read_toml(path) if path else {}
    for override in overrides:
        name, separator, text = override.partition("=")
        if not separator:
            raise SettingsError(f"expected name=value, got {override!r}")
        *sections, key = name.split(".", 2)
        target = config
        for section in sections:
            target = target.setdefault(section, {})
            if not isinstance(target, dict):
                raise SettingsError(f"unknown setting {name}")
        target[key] = text
    if "database" in config and "password" not in config["database"]:
        if PASSWORD_ENV_VAR not in os.environ:
            raise SettingsError(
                f"set database.password or the variable {PASSWORD_ENV_VAR}"
            )
        config["database"]["password"] = os.environ[PASSWORD_ENV_VAR]
    return _parse_section(Settings, config, prefix="")


def _read_toml(path: str) -> dict[str, Any]:
    try:
        with open(path, "rb") as file:
            return tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read {path}: {error}") from error


def _parse_section(settings_cls: type, config: Mapping[str, Any], prefix: str) -> Any:
    field_types = {item.name: item.type for item in fields(settings_cls)}
    parsed = {}
    for name, value in config.items():
        if name not in field_types:
            raise SettingsError(f"unknown setting {prefix}{name}")
        field_type = field_types[name]
        if isinstance(field_type, UnionType):
            field_type = get_args(field_type)[0]
        if is_dataclass(field_type) and isinstance(value, Mapping):
            parsed[name] = _parse_section(field_type, value, f"{name}.")
            continue
        try:
            parsed[name] = _CONVERTERS[get_origin(field_type) or field_type](value)
        except (AttributeError, KeyError, TypeError, ValueError) as error:
            raise SettingsError(f"{prefix}{name} cannot be {value!r}") from error
    return settings_cls(**parsed)


def _parse_duration(text: str) -> timedelta:
    number, unit = _DURATION_PATTERN.fullmatch(text.strip()).groups()
    return timedelta(**{f"{unit}s": float(number)})


def _parse_date(value: Any) -> date:
    return date.fromisoformat(str(value).strip())


def _parse_dates(value: Any) -> tuple[date | None, ...]:
    items = value.split(",") if isinstance(value, str) else value
    return tuple(
        None if str(item).strip() == "undated" else _parse_date(item) for item in items
    )


_CONVERTERS = {
    str: str,
    int: lambda value: int(str(value)),
    float: float,
    bool: lambda value: {"true": True, "false": False}[str(value).lower()],
    date: _parse_date,
    timedelta: _parse_duration,
    tuple: _parse_dates,
    Mapping: lambda value: {name: str(item) for name, item in value.items()},
}
