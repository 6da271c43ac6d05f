"""Live results: each student's latest result, the municipal scorecard and risk alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.errors import LateEventError
from cartilha.functions.clock import micros
from cartilha.functions.indicators import gap, risk_flag, target_for
from cartilha.operators.frames import filter_not_null, union_by_name
from cartilha.operators.joins import lookup
from cartilha.operators.ordered import with_running_totals
from cartilha.operators.tallies import OUTCOME, roll_up_stats, published_rate
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import (
    EVENT_FIELDS,
    EVENT_STUDENT_KEY,
    SEND_ORDER,
    STUDENT_RENAMES,
)
from cartilha.sources.lake import Lake
from cartilha.sources.scratch import Scratch
from cartilha.streaming.live_tables import LiveTable
from cartilha.streaming.sinks import Batch, KeyedTable, drain, stored_rows

_MUNICIPALITY_KEY = ("ano", "id_municipio")

ALERTS = "gold/alertas_risco"
LATEST_RESULTS = LiveTable("silver/resultado_atual", EVENT_STUDENT_KEY)
SCORECARD = LiveTable("gold/painel_municipio", _MUNICIPALITY_KEY, ranges=8)
COUNTED_RESULTS = LiveTable("state/resultados_contados", ("ano", "id_aluno"))
_ALERT_QUEUE = "state/fila_alertas"
_RUNNING_TOTALS = KeyedTable("state/totais_municipio", _MUNICIPALITY_KEY)
KEYED_TABLES = (_RUNNING_TOTALS,)

_SCORECARD_SCHEMA = (
    "ano int, id_municipio bigint, students bigint, "
    "rate double, target double, gap double, flag_risco bigint"
)
_ALERT_SCHEMA = "id_evento bigint, ano int, id_municipio bigint, alert string, events bigint, literate bigint"


def track_latest_results(events: DataFrame, lake: Lake) -> DataFrame:
    """Upsert the most recently sent event and the delivery count for each student and year."""
    valid_events = filter_not_null(events, *EVENT_STUDENT_KEY).select(
        *EVENT_FIELDS, "id_evento", "ts_envio"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        LATEST_RESULTS.keep_latest(batch, batch_df, SEND_ORDER)

    drain(valid_events, lake, LATEST_RESULTS.name, process_batch)
    return LATEST_RESULTS.read(
        lake, f"{valid_events.schema.toDDL()}, deliveries bigint"
    )


def track_scorecard(
    events: DataFrame,
    targets: DataFrame,
    lake: Lake,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Maintain each municipality's rate, target gap and risk flag from its students' latest results.

    Each batch retracts its students' previous contributions and adds their new ones, so it
    rewrites only those students' previous and current municipalities.
    """
    results = filter_not_null(events, "id_aluno").withColumnsRenamed(STUDENT_RENAMES)
    results = results.filter(F.col("ano").isin(*programme.stream_years))
    results = results.select(
        *COUNTED_RESULTS.keys, "id_municipio", OUTCOME, *SEND_ORDER
    )
    delta_columns = {
        "students": F.col("sign"),
        "outcome_sum": F.col("sign") * F.col(OUTCOME),
    }
    rate = published_rate()
    target = target_for(F.col("ano"), programme.target_years)
    indicators = {
        "rate": rate,
        "target": target,
        "gap": gap(rate, target),
        "flag_risco": risk_flag(rate, programme.risk_rate),
    }

    def apply_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
        totals = roll_up_stats(
            union_by_name([stored, deltas]), *_MUNICIPALITY_KEY
        ).filter("students > 0")
        scorecard = totals.join(targets, "id_municipio", "left").withColumns(indicators)
        return scorecard.select(*totals.columns, *indicators)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        changes = filter_not_null(
            COUNTED_RESULTS.keep_latest(batch, batch_df, SEND_ORDER),
            "id_municipio",
            OUTCOME,
        )
        SCORECARD.update(
            batch,
            roll_up_stats(changes.withColumns(delta_columns), *_MUNICIPALITY_KEY),
            apply_deltas,
        )

    drain(results, lake, SCORECARD.name, process_batch)
    return SCORECARD.read(lake, _SCORECARD_SCHEMA)


def raise_risk_alerts(
    events: DataFrame,
    lake: Lake,
    min_events: int = 10,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Append an alert for each event that moves a municipality's running rate into or out of risk.

    Events are processed in arrival order. Each run first queues its entire backlog, regardless of
    batching or input order, and then evaluates the whole queue at once. Alerts cannot be retracted,
    so a run raises `LateEventError` if an event arrived before one already processed for the same
    municipality.

    A stateful Python function would process all of a large municipality's events in one task;
    adding running totals to the stored totals distributes that work across tasks.
    """
    valid_events = (
        filter_not_null(events.withColumnsRenamed(STUDENT_RENAMES), *_MUNICIPALITY_KEY)
        .filter(F.col(OUTCOME).isin(0, 1))
        .select(
            "id_evento",
            *_MUNICIPALITY_KEY,
            OUTCOME,
            micros(F.col("ts_chegada")).alias("arrived"),
        )
    )
    increments = {"events": F.lit(1), "literate": F.col(OUTCOME)}
    arrival_order = F.struct("arrived", "id_evento")

    def is_at_risk(event_count: Column, literate_count: Column) -> Column:
        return (event_count >= min_events) & (
            100 * literate_count < programme.risk_rate * event_count
        )

    at_risk_after = is_at_risk(F.col("events"), F.col("literate"))
    at_risk_before = is_at_risk(F.col("events") - 1, F.col("literate") - F.col(OUTCOME))
    alert = F.when(at_risk_after, "entered").otherwise("recovered").alias("alert")

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in increments]
        return df.groupBy(*_MUNICIPALITY_KEY).agg(
            *sums, F.max("last_counted").alias("last_counted")
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with Scratch(lake.spark) as scratch:
            batch_df = scratch.keep(batch_df)
            batch_totals = aggregate_totals(
                batch_df.withColumns(increments | {"last_counted": arrival_order})
            )
            previous_totals = scratch.keep(
                batch.previous(_RUNNING_TOTALS, batch_totals)
            )
            late_events = lookup(batch_df, previous_totals, _MUNICIPALITY_KEY).filter(
                arrival_order < F.col("last_counted")
            )
            if event := late_events.first():
                raise LateEventError(
                    f"event {event.id_evento} arrived before event {event.last_counted.id_evento}, "
                    "which an earlier run has counted"
                )
            batch_running_totals = with_running_totals(
                batch_df, _MUNICIPALITY_KEY, ["arrived", "id_evento"], **increments
            )
            running_totals = lookup(
                batch_running_totals, previous_totals, _MUNICIPALITY_KEY
            ).withColumns(
                {
                    name: F.coalesce(name, F.lit(0)) + F.col(f"{name}_through")
                    for name in increments
                }
            )
            transitions = running_totals.filter(at_risk_after != at_risk_before)
            batch.append(
                ALERTS,
                transitions.select("id_evento", *_MUNICIPALITY_KEY, alert, *increments),
            )
            batch.upsert(
                _RUNNING_TOTALS,
                aggregate_totals(union_by_name([previous_totals, batch_totals])),
            )

    drain(
        valid_events,
        lake,
        _ALERT_QUEUE,
        lambda batch_df, batch: batch.append(_ALERT_QUEUE, batch_df),
    )
    if lake.has(_ALERT_QUEUE):
        queue = lake.spark.readStream.schema(valid_events.schema).parquet(
            lake.path(_ALERT_QUEUE)
        )
        drain(queue, lake, ALERTS, process_batch)
    return stored_rows(lake, ALERTS, _ALERT_SCHEMA)
