"""The command line: ``python -m thermcast COMMAND --warehouse FOLDER [--landing FOLDER]``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from thermcast import settings
from thermcast.functions.dates import as_utc, utc_now
from thermcast.models.lstm import SequenceModel
from thermcast.models.registry import (
    ALL_MODELS,
    DEFAULT_MODELS,
    SHARED_MODELS,
    ZONE_MODELS,
    Registry,
)
from thermcast.models.tuning import adaptive_search, random_search
from thermcast.operators.asof import Viewpoint
from thermcast.operators.splits import chronological_split
from thermcast.plans import (
    backfill,
    delivery,
    forecasting,
    loading,
    report_tables,
    retraining,
    screening,
    sync,
    training,
)
from thermcast.plans.forecast_inputs import (
    database_features,
    stored_features,
    stored_horizon,
)
from thermcast.plans.model_store import models_in_use, saved_models
from thermcast.plans.reliance import DEFAULT_NUM_SHUFFLES, permutation_importance
from thermcast.reports import blending, dashboard, explanations, quality, what_if
from thermcast.reports.sensitivity import WINDOW_MONTHS, hdd_sensitivity
from thermcast.session import build_session, materialize
from thermcast.sources import schemas
from thermcast.sources.commits import GRACE_SECONDS, PERIODS
from thermcast.sources.database import Database
from thermcast.sources.outbox import Outbox, folder_outbox
from thermcast.sources.services import GasService, LiveService, WeatherService, replay
from thermcast.sources.tables import stream_table
from thermcast.sources.warehouse import Warehouse
from thermcast.streaming import feeds, forecast_runs, payloads
from thermcast.streaming.listener import Landing, ForecastListener
from thermcast.streaming.runner import await_streams

log = logging.getLogger("thermcast")

Options = argparse.Namespace

_SEARCH_STRATEGIES = {"adaptive": adaptive_search, "random": random_search}
_TREE_REGISTRIES = {"shared": SHARED_MODELS, "zone": ZONE_MODELS}

_DIAGNOSTIC_TABLES = (
    training.TRAINING_NOTES,
    training.SKIPPED_ZONES,
    forecasting.FORECAST_PROBLEMS,
    screening.SUSPECT_DEMAND,
    feeds.FEED_STATUS,
    *backfill.FAILED_REQUEST_TABLES.values(),
)
_DISPLAY_TABLES = {name: report.table for name, report in report_tables.REPORTS.items()}
_DISPLAY_TABLES |= {spec.name: spec for spec in _DIAGNOSTIC_TABLES}
_STORED_TABLES = {spec.name: spec for spec in schemas.STORED_TABLES}
_TOPICS = {
    each.name: each
    for each in (delivery.FORECAST_MESSAGES, delivery.EVALUATION_MESSAGES)
}


def _now(options: Options) -> datetime:
    return as_utc(options.now or utc_now())


def _build_outbox(options: Options) -> Outbox | None:
    return folder_outbox(options.outbox) if options.outbox else None


def _get_trigger_interval(options: Options) -> float | None:
    return None if options.once else options.every


def _build_live_service(
    service: type[LiveService], url: str | None, options: Options
) -> LiveService | None:
    return service(url, options.connections) if url else None


def _landing_stream(
    warehouse: Warehouse, options: Options, spec: schemas.TableSpec
) -> DataFrame:
    if not options.landing:
        raise SystemExit(
            f"{options.command} follows {spec.name}, so it needs --landing"
        )
    return stream_table(warehouse.spark, options.landing, spec, options.files_per_batch)


def _zones(warehouse: Warehouse, options: Options) -> DataFrame:
    """Add or change zones, from a JSON list of their settings."""
    reader = warehouse.spark.read.schema(schemas.to_ddl(schemas.ZONES.columns))
    listed = reader.json(options.file, multiLine=True, mode="FAILFAST")
    if not listed.filter(isnull(settings.ZONE)).isEmpty():
        raise SystemExit(f"every zone in {options.file} needs a {settings.ZONE}")
    warehouse.upsert(schemas.ZONES, listed)
    return warehouse.read(schemas.ZONES).withColumn(
        "locations", col("locations.location")
    )


def _backfill(warehouse: Warehouse, options: Options) -> DataFrame:
    """Fetch gas and weather history and load it."""
    if (options.start is None) != (options.end is None):
        raise SystemExit("give both --start and --end, or neither")
    gas, weather = (
        _build_live_service(service, url, options)
        or replay(warehouse.read(service.payloads))
        for service, url in (
            (GasService, options.gas_url),
            (WeatherService, options.weather_url),
        )
    )
    return backfill.backfill(
        warehouse, gas, weather, _now(options).date(), options.start, options.end
    )


def _load(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load gas and weather answers as they land."""
    streams = [
        payloads.start_payload_ingestion(
            warehouse,
            feed,
            _landing_stream(warehouse, options, feed.payloads),
            _get_trigger_interval(options),
        )
        for feed in (loading.GAS_FEED, loading.WEATHER_FEED)
    ]
    await_streams(streams)
    return quality.table_extents(warehouse.read_or_empty)


def _select_training_models(
    options: Options, usual: Registry = DEFAULT_MODELS
) -> Registry:
    family = _TREE_REGISTRIES.get(options.trees, usual).register(SequenceModel())
    return family.only(options.models or DEFAULT_MODELS.names)


def _select_named_models(options: Options) -> Registry | None:
    return ALL_MODELS.only(options.models) if options.models else None


def _build_database(warehouse: Warehouse, options: Options) -> Database:
    return Database(warehouse.spark, **json.loads(options.database.read_text()))


def _load_training_features(warehouse: Warehouse, options: Options) -> DataFrame:
    if options.screened:
        return warehouse.read(screening.SCREENED_FEATURES)
    if options.database:
        return database_features(_build_database(warehouse, options))
    return stored_features(warehouse)


def _screen(warehouse: Warehouse, options: Options) -> DataFrame:
    """Set aside the demand figures that weather and calendar cannot explain."""
    return screening.screen_demand(warehouse, options.max_score)


def _train(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train, test and save the models of every zone."""
    run = training.train(
        warehouse,
        _load_training_features(warehouse, options),
        _now(options),
        _select_training_models(
            options, ZONE_MODELS if options.tune else DEFAULT_MODELS
        ),
        search=(
            partial(_SEARCH_STRATEGIES[options.tune], trials=options.trials)
            if options.tune
            else None
        ),
        versions_kept=options.keep,
        outbox=_build_outbox(options),
    )
    if skipped := warehouse.read(training.SKIPPED_ZONES).count():
        log.warning(
            "%d zones have too little history; see 'show skipped_zones'", skipped
        )
    return dashboard.leaderboard(run.evaluations)


def _retrain(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train only the models that are missing or old."""
    models = _select_training_models(options)
    return retraining.retrain_due(
        warehouse,
        _now(options),
        options.max_age,
        models,
        options.keep,
        _build_outbox(options),
    )


def _forecast(warehouse: Warehouse, options: Options) -> DataFrame:
    """Forecast the coming days with the current models."""
    now = _now(options)
    rows = forecasting.run_forecast(
        warehouse,
        now,
        days=options.days,
        models=_select_named_models(options) or models_in_use(warehouse),
        outbox=_build_outbox(options),
        weather_service=_build_live_service(
            WeatherService, options.weather_url, options
        ),
        partial_runs=options.partial_runs,
    )
    problems = warehouse.read(forecasting.FORECAST_PROBLEMS, [now.date()])
    of_this_run = problems.filter(col("created_at") == lit(now))
    for problem, count in of_this_run.groupBy("problem").count().collect():
        log.warning("%s: %d zone models; see 'show forecast_problems'", problem, count)
    return rows


def _gaps(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the forecasts that a run cannot make, each with its reason."""
    today = _now(options).date()
    zones = warehouse.read(schemas.ZONES)
    horizon = materialize(
        stored_horizon(warehouse, Viewpoint.of(today), zones, options.days)
    )
    models = _select_named_models(options) or models_in_use(warehouse)
    return what_if.missing_forecasts(
        zones, horizon, saved_models(warehouse), today, options.days, models
    )


def _filter_by_zone(rows: DataFrame, options: Options) -> DataFrame:
    return (
        rows
        if options.zone is None
        else rows.filter(col(settings.ZONE) == options.zone)
    )


def _zones_with_models(warehouse: Warehouse, options: Options) -> DataFrame:
    files = _filter_by_zone(warehouse.read(schemas.MODEL_FILES), options)
    return files.select(settings.ZONE).distinct()


def _explain(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show how far each input moves each forecast from the model's usual prediction."""
    zones = _zones_with_models(warehouse, options)
    horizon = stored_horizon(
        warehouse, Viewpoint.of(_now(options).date()), zones, options.days
    )
    history = stored_features(warehouse, zones=zones)
    return explanations.explain_forecasts(
        materialize(horizon), materialize(history), saved_models(warehouse)
    )


def _reliance(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show how much each model's test error grows when one of its inputs is shuffled."""
    features = stored_features(warehouse, zones=_zones_with_models(warehouse, options))
    history = materialize(chronological_split(features))
    models = models_in_use(warehouse)
    return permutation_importance(
        history, saved_models(warehouse), models, shuffles=options.shuffles
    )


def _sensitivity(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show how demand per degree day has moved, from the sums that 'reports' keeps."""
    sums = _filter_by_zone(warehouse.read(report_tables.TREND_SUMS), options)
    return hdd_sensitivity(sums, options.months)


def _blend(warehouse: Warehouse, options: Options) -> DataFrame:
    """Combine the models' predictions for the coming days, weighted by their recent accuracy."""
    stored = map(warehouse.read, (schemas.FORECASTS, schemas.GAS_READINGS))
    return blending.blend_forecasts(*stored).filter(
        col("forecast_date") > _now(options).date()
    )


def _deliver(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge staged forecast runs, and publish each of them once."""
    courier = delivery.Courier(
        warehouse, delivery.FORECAST_MESSAGES, _build_outbox(options)
    )
    runs = _landing_stream(warehouse, options, schemas.FORECAST_RUNS)
    await_streams(
        [
            forecast_runs.start_run_delivery_stream(
                courier, runs, _get_trigger_interval(options)
            )
        ]
    )
    return courier.topic.waiting(warehouse).drop("message")


def _resend(warehouse: Warehouse, options: Options) -> DataFrame:
    """Publish the messages that are still waiting, and list those that are refused again."""
    topic = _TOPICS[options.topic]
    delivery.Courier(warehouse, topic, _build_outbox(options)).resend()
    return topic.waiting(warehouse).drop("message")


def _listen(warehouse: Warehouse, options: Options) -> None:
    """Store readings and weather as they land, forecast on every wake-up, and watch the feeds."""
    follow = partial(_landing_stream, warehouse, options)
    interval = _get_trigger_interval(options)
    messages = follow(schemas.QUEUE_MESSAGES)
    landed = [
        Landing(spec, follow(spec)) for spec in (schemas.GAS_READINGS, schemas.WEATHER)
    ]
    if options.live:
        landed.append(Landing(loading.GAS_FEED, follow(schemas.GAS_PAYLOADS)))
    listener = ForecastListener(
        warehouse,
        _select_named_models(options),
        options.days,
        _build_outbox(options),
        landed,
        _build_live_service(WeatherService, options.weather_url, options),
        partial_runs=options.partial_runs,
    )
    if options.live:
        forecasts = listener.live(messages, partial(_now, options), interval)
    else:
        forecasts = listener.on_messages(messages, interval)
    await_streams([forecasts, feeds.watch_feeds(warehouse, messages, interval)])


def _reports(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge staged forecast runs and keep the report tables current."""
    runs = _landing_stream(warehouse, options, schemas.FORECAST_RUNS)
    export = (
        report_tables.ReportExport(warehouse, options.export)
        if options.export
        else None
    )
    if options.once:
        forecast_runs.refresh_reports_once(warehouse, runs, _now(options).date())
        if export:
            export.update()
    else:
        refreshing = forecast_runs.start_report_refresh_stream(
            warehouse, runs, lambda: _now(options).date(), options.every, export
        )
        await_streams([refreshing])
    return report_tables.compute_report_totals(
        partial(report_tables.read_report, warehouse)
    )


def _show(warehouse: Warehouse, options: Options) -> DataFrame:
    """Print a written report, or what a job has noted."""
    return _filter_by_zone(warehouse.read(_DISPLAY_TABLES[options.report]), options)


def _rearrange(warehouse: Warehouse, options: Options) -> None:
    """Rewrite a table that has grown, with another --period or number of --buckets."""
    warehouse.rearrange(_STORED_TABLES[options.table], options.period, options.buckets)


def _unused(warehouse: Warehouse, options: Options) -> None:
    """Print the folders of replaced data that no table needs any more, one per line."""
    for path in warehouse.replaced_folders(options.grace * 3600):
        print(path)


def _sync(warehouse: Warehouse, options: Options) -> DataFrame:
    """Copy changes from the landing folder, or from or to a relational database."""
    if options.database:
        other = _build_database(warehouse, options)
    elif options.landing and options.direction == "pull":
        other = Warehouse.copy_of(warehouse.spark, options.landing)
    else:
        raise SystemExit(f"sync {options.direction} needs --database")
    if options.direction == "pull":
        return sync.pull(other, warehouse, options.since)
    return sync.push(warehouse, other, options.since)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--warehouse", required=True, help="folder of the tables that jobs write"
    )
    shared.add_argument(
        "--landing", help="read-only folder of NAME.parquet input tables"
    )
    shared.add_argument(
        "--period", choices=PERIODS, help="partition size; by default to suit the data"
    )
    shared.add_argument(
        "--buckets", type=_positive, help="parts of each period, by zone"
    )
    shared.add_argument(
        "--now", type=datetime.fromisoformat, help="run time in place of the clock"
    )
    shared.add_argument(
        "--rows", type=_positive, default=20, help="result rows to print"
    )

    modelling = argparse.ArgumentParser(add_help=False)
    modelling.add_argument("--models", nargs="+", choices=ALL_MODELS.names)
    modelling.add_argument("--outbox", help="folder to publish JSON messages to")

    fitting = argparse.ArgumentParser(add_help=False)
    fitting.add_argument(
        "--trees",
        choices=_TREE_REGISTRIES,
        help="grow all trees over all zones or by zone",
    )
    fitting.add_argument(
        "--keep",
        type=_positive,
        default=settings.VERSIONS_TO_KEEP,
        help="versions per model",
    )

    fetching = argparse.ArgumentParser(add_help=False)
    fetching.add_argument(
        "--weather-url", help="live weather service, in place of landed answers"
    )
    fetching.add_argument(
        "--connections",
        type=_positive,
        default=LiveService.connections,
        help="requests at a time",
    )

    looking_ahead = argparse.ArgumentParser(add_help=False)
    looking_ahead.add_argument("--days", type=_positive, default=settings.HORIZON_DAYS)

    serving = argparse.ArgumentParser(add_help=False)
    serving.add_argument(
        "--partial-runs",
        action="store_true",
        help="keep a zone's other models if one raises",
    )

    continuous = argparse.ArgumentParser(add_help=False)
    continuous.add_argument("--once", action="store_true", help="catch up, then stop")
    continuous.add_argument(
        "--every", type=_positive, default=settings.REFRESH_SECONDS, metavar="SECONDS"
    )
    continuous.add_argument("--files-per-batch", type=_positive)

    parser = argparse.ArgumentParser(
        prog="thermcast", description="Gas demand forecasting on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, parents=[shared, *parents]
        )
        own.set_defaults(job=job)
        return own

    command(_zones).add_argument("file")

    own = command(_backfill, fetching)
    own.add_argument("--start", type=date.fromisoformat)
    own.add_argument("--end", type=date.fromisoformat)
    own.add_argument(
        "--gas-url", help="live gas service; without it, landed answers are replayed"
    )

    command(_load, continuous)

    own = command(_train, modelling, fitting)
    own.add_argument("--tune", nargs="?", const="adaptive", choices=_SEARCH_STRATEGIES)
    own.add_argument("--trials", type=_positive, default=settings.SEARCH_TRIALS)
    source = own.add_mutually_exclusive_group()
    source.add_argument(
        "--screened", action="store_true", help="learn from what 'screen' kept"
    )
    source.add_argument("--database", type=Path, help="learn from a database's tables")

    command(_screen).add_argument(
        "--max-score", type=float, default=screening.MAX_SCORE
    )

    own = command(_retrain, modelling, fitting)
    own.add_argument(
        "--max-age", type=_positive, default=retraining.MAX_AGE_DAYS, metavar="DAYS"
    )

    command(_forecast, modelling, looking_ahead, fetching, serving)
    command(_gaps, modelling, looking_ahead)
    command(_explain, looking_ahead).add_argument("--zone", type=int)
    command(_blend)

    own = command(_reliance)
    own.add_argument("--zone", type=int)
    own.add_argument("--shuffles", type=_positive, default=DEFAULT_NUM_SHUFFLES)

    own = command(_sensitivity)
    own.add_argument("--zone", type=int)
    own.add_argument("--months", type=_positive, default=WINDOW_MONTHS)

    command(_deliver, continuous).add_argument("--outbox", required=True)
    own = command(_resend)
    own.add_argument("topic", choices=_TOPICS)
    own.add_argument("--outbox", required=True)

    own = command(_listen, modelling, looking_ahead, continuous, fetching, serving)
    own.add_argument(
        "--live",
        action="store_true",
        help="also load gas answers, and forecast on whatever lands",
    )

    own = command(_reports, continuous)
    own.add_argument(
        "--export", help="new folder in which to keep plain Parquet copies"
    )

    command(_rearrange).add_argument("table", choices=_STORED_TABLES)

    own = command(_unused)
    own.add_argument(
        "--grace", type=float, default=GRACE_SECONDS / 3600, metavar="HOURS"
    )

    own = command(_show)
    own.add_argument("report", choices=_DISPLAY_TABLES)
    own.add_argument("--zone", type=int)

    own = command(_sync)
    own.add_argument("direction", choices=["pull", "push"])
    own.add_argument(
        "--database", type=Path, help="JSON file with the connection settings"
    )
    own.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="only rows written from this time on",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"thermcast {options.command}")
    warehouse = Warehouse(
        spark,
        options.warehouse,
        options.landing,
        period=options.period,
        buckets=options.buckets,
    )
    try:
        result = options.job(warehouse, options)
    except FileNotFoundError as missing:
        raise SystemExit(f"{options.command}: {missing}") from None
    except KeyboardInterrupt:
        raise SystemExit(
            f"{options.command}: stopped; run it again to resume"
        ) from None
    if result is not None:
        result.orderBy(*result.columns).show(options.rows, truncate=False)
