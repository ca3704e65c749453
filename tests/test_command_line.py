"""Tests for settings, schema validation and the CLI."""

import re
from datetime import date, timedelta
from pathlib import Path

import pytest

from claimsieve import cli
from claimsieve.catalog import JOBS, get_job_description
from claimsieve.schemas import CLAIMS, SchemaError, enforce_schema
from claimsieve.settings import (
    PASSWORD_ENV_VAR,
    Settings,
    SettingsError,
    StreamSettings,
    load_settings,
)
from tests.comparison import collect_sorted_rows
from tests.rows import make_claim_rows, write_tables


def test_overrides_take_precedence_over_settings_file(tmp_path):
    settings_path = tmp_path / "site.toml"
    settings_path.write_text(
        'k = 2\ndays = [2024-03-01, "undated"]\n[stream]\nlateness = "2 hours"\n'
    )
    overrides = ["k=1.5", "stream.follow=true", "topic.options.kafka.client.id=a=b"]
    settings = load_settings(str(settings_path), overrides)
    assert (settings.k, settings.days) == (1.5, (date(2024, 3, 1), None))
    assert settings.stream == StreamSettings(follow=True, lateness=timedelta(hours=2))
    assert settings.topic.options == {"kafka.client.id": "a=b"}


@pytest.mark.parametrize(
    "overrides",
    [
        ["k"],
        ["k=much"],
        ["k=nan"],
        ["k=1", "k.more=2"],
        ["kay=1"],
        ["window=soon"],
        ["window=0 seconds"],
        ["single_file=yes"],
        ["feed_mode=dk"],
        ["stream=fast"],
        ["stream.files_per_batch=0"],
        ["stream.follow=true", "stream.final=true"],
    ],
    ids=" ".join,
)
def test_rejects_invalid_settings(overrides):
    with pytest.raises(SettingsError):
        load_settings(overrides=overrides)


def test_password_is_required_and_can_be_set_by_env_var(monkeypatch):
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    with pytest.raises(SettingsError, match="password"):
        load_settings(overrides=["database.port=6543"])
    # Dummy password for this test.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    database = load_settings(overrides=["database.port=6543"]).database
    assert (database.port, database.password) == (6543, "made-up")


def test_input_is_not_final_when_stream_can_continue():
    assert Settings().input_is_final
    assert not Settings(output_dir="out").input_is_final
    assert not Settings(stream=StreamSettings(follow=True)).input_is_final
    assert Settings(output_dir="out", stream=StreamSettings(final=True)).input_is_final


def test_enforce_schema_widens_types_and_rejects_lossy_casts(spark):
    exprs = "now() AS CREATED_AT", "1 AS ID", "2Y AS patient_id", "'note' AS extra"
    claims_df = enforce_schema(
        spark.range(1).selectExpr(*exprs, "1.5 AS amount"), CLAIMS, "claims"
    )
    assert claims_df.schema.simpleString() == CLAIMS.simpleString()
    with pytest.raises(SchemaError, match=r"claims: amount is decimal\(20,19\)"):
        enforce_schema(
            spark.range(1).selectExpr(*exprs, f"1.{5:019} AS amount"), CLAIMS, "claims"
        )


def test_cli_runs_job_by_name_and_prints_and_saves_result(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "in", claims=make_claim_rows([0, 2]))
    output_path = str(tmp_path / "stats")
    cli.main(
        ["claim_stats", "--data", data_dir, "--set", "k=2.5", "--save", output_path]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(2, 1.0, 1.0, 3.5)]
    assert "3.5" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job"], "invalid choice"),
        (["claim_stats"], "give a data folder"),
        (["claim_stats", "--data", "no/such/folder"], "no/such/folder/claims.parquet"),
        (["claim_stats", "--settings", "no-such-file.toml"], "no-such-file.toml"),
        (["order_feed_stream", "--set", "feed_mode=x"], "k, d or kd"),
    ],
)
def test_cli_exits_with_error_message_on_invalid_arguments(
    spark, capsys, arguments, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err


def test_readme_describes_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    descriptions = dict(re.findall(r"^\| `(\w+)` \| ([^|]+) \|$", readme, re.MULTILINE))
    assert descriptions == {name: get_job_description(name) for name in JOBS}
