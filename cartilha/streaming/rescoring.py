"""Detect students whose score changes shortly after it was sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.clock import DAY, micros, period_number
from cartilha.operators.frames import filter_not_null, union_with_label
from cartilha.operators.joins import lookup, skew_join
from cartilha.operators.tallies import SCORE
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import EVENT_STUDENT_KEY, to_ddl
from cartilha.sources.lake import Lake
from cartilha.sources.scratch import Scratch
from cartilha.streaming.sinks import Batch, drain, stored_rows

RESCORES = "gold/reavaliacoes"

_SENT_SCORES = "state/notas_enviadas"
_COLUMNS = {
    "first_event": "bigint",
    "second_event": "bigint",
    "id_aluno": "bigint",
    "nu_ano_avaliacao": "int",
    "score_change": "double",
    "crossed_cutoff": "boolean",
}


def detect_rescoring(
    events: DataFrame,
    lake: Lake,
    within_days: int = 7,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Append each pair of different scores sent for the same student up to `within_days` apart.

    A stream-stream join without a watermark would keep every event in state indefinitely. Instead,
    events are stored partitioned by send period, and each batch reads only its own and adjacent
    partitions. A pair is emitted by the batch that contains its later-arriving event.
    """
    sent_micros = micros(F.col("ts_envio"))
    scores = (
        filter_not_null(events, *EVENT_STUDENT_KEY)
        .filter(F.col(SCORE).between(programme.lowest_score, programme.highest_score))
        .select(
            *EVENT_STUDENT_KEY,
            F.col("id_evento").alias("event"),
            F.col(SCORE).alias("score"),
            sent_micros.alias("sent"),
        )
        .withColumn("period", period_number(F.col("sent"), 2 * within_days * DAY))
    )
    first_score = F.col("first_score")
    second_score = F.col("second_score")
    change_columns = {
        "score_change": second_score - first_score,
        "crossed_cutoff": (first_score >= programme.cutoff)
        != (second_score >= programme.cutoff),
    }

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with Scratch(lake.spark) as scratch:
            new_events = scratch.keep(batch_df)
            candidates = scratch.keep(_get_rescored_student_events(new_events, lake))
            pairs = find_score_changes(scratch, candidates, within_days)
            batch.append(RESCORES, pairs.withColumns(change_columns).select(*_COLUMNS))
            batch.append(_SENT_SCORES, new_events, ["period"])

    drain(scores, lake, RESCORES, process_batch)
    return stored_rows(lake, RESCORES, to_ddl(_COLUMNS))


def _get_rescored_student_events(new_events: DataFrame, lake: Lake) -> DataFrame:
    """Return new and stored events for students in `new_events` with multiple distinct scores.

    Stored events are read only from the same or adjacent periods.
    """
    periods = [period for [period] in new_events.select("period").distinct().collect()]
    is_nearby_period = F.col("period").isin(
        {period + offset for period in periods for offset in (-1, 0, 1)}
    )
    stored_events = stored_rows(lake, _SENT_SCORES, new_events.schema).filter(
        is_nearby_period
    )
    all_events = union_with_label(
        {True: new_events, False: stored_events}, "is_fresh"
    ).drop("period")
    is_rescored = F.bool_or("is_fresh") & (F.min("score") < F.max("score"))
    students = all_events.groupBy(*EVENT_STUDENT_KEY).agg(
        is_rescored.alias("is_rescored")
    )
    return lookup(all_events, students.filter("is_rescored"), EVENT_STUDENT_KEY, "semi")


def find_score_changes(
    scratch: Scratch, events: DataFrame, within_days: int
) -> DataFrame:
    """Self-join materialized `events` into pairs with different scores, at least one `is_fresh`.

    Non-key columns are prefixed `first_` and `second_`. Each event is joined to the student's other
    distinct scores within `within_days`, and only then to the events with those scores. A score
    sent a million times is therefore never compared with its duplicates, and the work scales with
    the number of output pairs and is distributed across all tasks.
    """
    events = events.withColumn("day", period_number(F.col("sent"), DAY))
    non_key_columns = events.drop(*EVENT_STUDENT_KEY).columns
    first_events, second_events = (
        events.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in non_key_columns}
        )
        for prefix in ("first", "second")
    )
    day_key = [*EVENT_STUDENT_KEY, "second_day", "second_is_fresh"]
    score_key = [*day_key, "second_score"]
    candidate_days = F.explode(
        F.sequence("first_day", F.col("first_day") + within_days)
    )
    allowed_fresh_flags = F.expr(
        "explode(if(first_is_fresh, array(true, false), array(true)))"
    )
    probe_events = first_events.withColumn("second_day", candidate_days).withColumn(
        "second_is_fresh", allowed_fresh_flags
    )
    other_scores = skew_join(
        probe_events, second_events.select(*score_key).distinct(), day_key
    )
    other_scores = scratch.keep(other_scores.filter("first_score != second_score"))
    elapsed = F.col("second_sent") - F.col("first_sent")
    return skew_join(other_scores, second_events, score_key).filter(
        elapsed.between(1, within_days * DAY)
    )
