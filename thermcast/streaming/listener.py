"""Rerun forecasts when an update notification or new input data arrives."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, struct
from pyspark.sql.streaming import StreamingQuery

from thermcast.functions.dates import as_utc, utc_date, utc_now
from thermcast.models.registry import DEFAULT_MODELS, Registry
from thermcast.operators.asof import Viewpoint
from thermcast.operators.horizon import ISSUE_KEY
from thermcast.operators.messages import tag_updates
from thermcast.operators.splits import DEFAULT_FEATURES, FeatureSet
from thermcast.plans.delivery import FORECAST_MESSAGES, Courier
from thermcast.plans.forecast_inputs import stored_horizon
from thermcast.plans.forecasting import FORECAST_PROBLEMS, RUN, AddInputs, forecast_from
from thermcast.plans.loading import Feed, load
from thermcast.plans.model_store import models_in_use
from thermcast.session import broadcast_if_small, materialize
from thermcast.settings import HORIZON_DAYS, ZONE
from thermcast.sources.outbox import Outbox
from thermcast.sources.schemas import TableSpec
from thermcast.sources.services import Service
from thermcast.sources.warehouse import Warehouse, collect_distinct_days
from thermcast.streaming.runner import start_with_batch_id

# The latest live run per zone, with its inputs. An empty run also overwrites the previous one.
LAST_RUNS = TableSpec(
    "last_runs",
    {
        ZONE: "bigint",
        "created_at": "timestamp",
        "forecasts": "array<struct<forecast_date:date,model_name:string,"
        "forecast_demand_mcm:double,hdd:double,avg_wind_ms:double,linepack:double,source:string>>",
    },
    key=(ZONE,),
    version=("created_at",),
    optional=True,
)

# A message dated outside this range has a corrupt timestamp; no table could store its forecast.
_VALID_DATE_RANGE = date(1901, 1, 1), date(9998, 12, 31)


class Landing(NamedTuple):
    """A stream of rows for a warehouse table, or of service payloads for a feed."""

    target: TableSpec | Feed
    stream: DataFrame


@dataclass(frozen=True)
class ForecastListener:
    """Reruns zone forecasts using the current tables and models.

    If ``models`` is None, each run uses every built-in model trained so far. Rows from the
    ``landed`` streams are written to their tables before each run. Zones without a usable stored
    run fall back to ``weather_service``, and ``add_inputs`` supplies the columns of a custom
    ``feature_set``. Message, fetch and model failures are recorded in ``FORECAST_PROBLEMS`` and do
    not block other work. A storage failure stops the stream, and the batch is replayed on restart.
    Each run reaches ``outbox`` exactly once, even if its batch is replayed or a send is rejected.
    """

    warehouse: Warehouse
    models: Registry | None = DEFAULT_MODELS
    days: int = HORIZON_DAYS
    outbox: Outbox | None = None
    landed: Sequence[Landing] = ()
    weather_service: Service | None = None
    feature_set: FeatureSet = DEFAULT_FEATURES
    add_inputs: AddInputs = lambda df: df
    partial_runs: bool = False

    def on_messages(
        self, messages: DataFrame, every_seconds: float | None = None
    ) -> StreamingQuery:
        """Run a forecast for each zone referenced by a message.

        Runs use the message's event time rather than processing time, so replays are idempotent.
        Within a batch, only the latest message per zone and day is processed, since its run would
        overwrite the others.
        """

        def run_forecasts(batch_df: DataFrame, batch_id: int) -> None:
            by_zone_day = batch_df.dropna(subset="sent_at").groupBy(
                ZONE, utc_date("sent_at").alias("as_of")
            )
            requests_df = materialize(
                by_zone_day.agg(F.max("sent_at").alias("created_at"))
            )
            is_valid_date = col("as_of").between(*_VALID_DATE_RANGE)
            self._report_bad_messages(requests_df.filter(~is_valid_date))
            self._run(requests_df.filter(is_valid_date), batch_id)

        return self._start("listener", messages, run_forecasts, every_seconds)

    def live(
        self,
        messages: DataFrame,
        clock: Callable[[], datetime] = utc_now,
        every_seconds: float | None = None,
    ) -> StreamingQuery:
        """Forecast as of ``clock`` for zones with a message or new input; update ``LAST_RUNS``."""

        def run_forecasts(batch_df: DataFrame, batch_id: int) -> None:
            now = as_utc(clock())
            time_cols = {"as_of": lit(now.date()), "created_at": lit(now)}
            requests_df = materialize(
                batch_df.select(ZONE).distinct().withColumns(time_cols)
            )
            if (forecasts_df := self._run(requests_df, batch_id)) is not None:
                forecasts_agg = collect_list(
                    struct(*forecasts_df.drop(*RUN).columns)
                ).alias("forecasts")
                runs_df = requests_df.join(
                    forecasts_df.groupBy(*RUN).agg(forecasts_agg), RUN, "left"
                )
                self.warehouse.upsert(LAST_RUNS, materialize(runs_df))

        return self._start("live", messages, run_forecasts, every_seconds)

    def _start(
        self,
        name: str,
        messages: DataFrame,
        run_forecasts: Callable[[DataFrame, int], None],
        every_seconds: float | None,
    ) -> StreamingQuery:
        """Union all sources into one stream, so a run sees inputs that arrived with its message."""
        streams = [
            source.stream.select(ZONE, struct("*").alias(f"landed_{index}"))
            for index, source in enumerate(self.landed)
        ]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for index, (target, _) in enumerate(self.landed):
                input_df = batch_df.dropna(subset=f"landed_{index}").select(
                    f"landed_{index}.*"
                )
                if not input_df.isEmpty():
                    self._store(target, input_df)
            run_forecasts(batch_df, batch_id)

        if self.outbox:
            Courier(self.warehouse, FORECAST_MESSAGES, self.outbox).resend()
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        events_df = reduce(union, streams, tag_updates(messages))
        return start_with_batch_id(
            self.warehouse, name, events_df, process_batch, every_seconds
        )

    def _models(self) -> Registry:
        return self.models or models_in_use(self.warehouse)

    def _store(self, target: TableSpec | Feed, df: DataFrame) -> None:
        if isinstance(target, Feed):
            load(self.warehouse, target, df)
        else:
            self.warehouse.upsert(target, df)

    def _run(self, requests_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Forecast each (zone_id, as_of, created_at) request; return the rows with their inputs."""
        if not (as_of_dates := collect_distinct_days(requests_df, "as_of")):
            return None
        as_of_view = Viewpoint(as_of_dates, broadcast_if_small(requests_df))
        inputs = self.feature_set.inputs
        horizon_df = stored_horizon(
            self.warehouse,
            as_of_view,
            requests_df,
            self.days,
            inputs,
            self.weather_service,
        )
        horizon_df = materialize(horizon_df.join(as_of_view.requests, ISSUE_KEY))
        forecasts_df = forecast_from(
            self.warehouse,
            horizon_df,
            self._models(),
            self.feature_set,
            self.outbox,
            requests_df,
            self.add_inputs,
            self.partial_runs,
            batch_id,
        )
        assumptions_df = horizon_df.selectExpr(
            *RUN, "gas_date as forecast_date", "linepack", "source"
        )
        if self.weather_service:
            assumptions_df = assumptions_df.replace("fallback", "fetched", "source")
        return forecasts_df.join(assumptions_df, [*RUN, "forecast_date"])

    def _report_bad_messages(self, requests_df: DataFrame) -> None:
        if not requests_df.isEmpty():
            problems_df = requests_df.select(
                ZONE,
                lit(utc_now()).alias("created_at"),
                explode(lit(self._models().names)).alias("model_name"),
                lit("bad_message").alias("problem"),
            )
            self.warehouse.upsert(FORECAST_PROBLEMS, problems_df)
