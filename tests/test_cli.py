"""End-to-end CLI tests that follow the steps of an initial setup."""

from pathlib import Path

import pytest

from thermcast import cli


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)

    def run_command(*arguments):
        cli.main(
            [
                *arguments,
                "--warehouse",
                str(tmp_path),
                "--landing",
                odd_dir,
                "--now",
                "2025-02-14T18:00",
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_commands_run_end_to_end(run, tmp_path, caplog):
    assert "rows_after" in run("backfill")
    assert "gas_readings" in run("load", "--once")
    assert "rmse_rank" in run("train", "--models", "linear")
    assert "too little history" in caplog.text
    assert "2025-02-16" in run(
        "forecast",
        "--models",
        "linear",
        "--days",
        "2",
        "--outbox",
        str(tmp_path / "out"),
    )
    assert list((tmp_path / "out").glob("*.txt"))
    run("listen", "--once", "--live")
    run("reports", "--once", "--export", str(tmp_path / "plain"))
    assert list((tmp_path / "plain" / "outlook").glob("*.parquet"))
    assert "12.3" in run("show", "outlook", "--zone", "4")


def test_default_forecast_includes_trained_lstm_and_diagnostics_are_shown(run):
    run("train", "--models", "lstm")
    assert "|lstm " in run("forecast", "--days", "1")
    assert "[hdd, avg_wind_ms, linepack, day_of_week]" in run("show", "training_notes")
    assert "|59 " in run("show", "skipped_zones")
    assert "no_current_model" in run("show", "forecast_problems", "--zone", "6")
    assert "damaged_model" in run("gaps", "--models", "gbm")
    run("retrain", "--models", "linear")
    assert "training_notes/commit-0000000001" in run("unused", "--grace", "0")


def test_screen_explain_blend_and_deliver_commands(run, tmp_path):
    assert "estimate_mcm" in run("screen")
    assert "rmse_rank" in run("train", "--screened", "--models", "linear")
    assert "|hdd " in run("explain", "--zone", "1")
    assert "blend_mcm" in run("blend")
    for command in (["deliver", "--once"], ["resend", "forecasts"]):
        assert "forecasts/" not in run(*command, "--outbox", str(tmp_path / "out"))
    assert list((tmp_path / "out").glob("*.txt"))
    run("rearrange", "forecasts", "--buckets", "2")
    assert list(tmp_path.glob("forecasts/*/period=*/bucket=1"))


def test_new_tables_use_requested_bucket_count_and_can_be_analysed(run, tmp_path):
    run("reports", "--once", "--buckets", "2")
    assert list(tmp_path.glob("forecasts/*/period=*/bucket=1"))
    assert "|2025-01-01 " in run("sensitivity", "--zone", "1", "--months", "2")
    assert "|hdd " in run("reliance", "--zone", "1", "--shuffles", "1")


def test_zones_are_upserted_from_file(run):
    output = run("zones", str(Path(__file__).parents[1] / "examples" / "uk_zone.json"))
    assert (
        "london, birmingham" in output and "|Six " in output and "|One " not in output
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["backfill", "--start", "2025-01-01"],
        ["forecast", "--days", "0"],
        ["backfill", "--connections", "0"],
        ["train", "--models", "magic"],
    ],
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit):
        run(*arguments)
