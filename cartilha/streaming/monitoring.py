"""Event stream monitoring: volume, lateness, weekly literacy, upload sessions and coverage.

All jobs are streaming aggregations, which partially aggregate events before the shuffle. Their
state size scales with the number of days, states and schools, not with the number of events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.clock import HOUR, MINUTE, SECOND, micros, period_number
from cartilha.functions.numeric import percent
from cartilha.functions.sketches import distinct_estimate, distinct_sketch
from cartilha.operators.frames import filter_not_null
from cartilha.operators.tallies import OUTCOME, SCORE
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.sources.lake import Lake
from cartilha.streaming.sinks import KeyedTable, keep_current

DAILY_VOLUME = KeyedTable("gold/envios_diarios", ("send_day", "sg_uf"))
DAILY_SCORES = KeyedTable("gold/notas_diarias", ("send_day", "sg_uf"))
SCHOOL_ACTIVITY = KeyedTable("gold/atividade_escolas", ("id_escola", "slot"))
COVERAGE = KeyedTable("gold/cobertura_streaming", ("nu_ano_avaliacao", "sg_uf"))
KEYED_TABLES = (DAILY_VOLUME, DAILY_SCORES, SCHOOL_ACTIVITY, COVERAGE)


def monitor_daily_volume(
    events: DataFrame, lake: Lake, late_threshold: int = HOUR
) -> DataFrame:
    """Aggregate volume, literate results and lateness by state and send date, late data included."""
    delay = micros(F.col("ts_chegada")) - micros(F.col("ts_envio"))
    daily_volume = events.groupBy(F.to_date("ts_envio").alias("send_day"), "sg_uf").agg(
        F.count("*").alias("events"),
        F.count_if(F.col(OUTCOME) == 1).alias("literate"),
        F.count_if(delay > late_threshold).alias("late_events"),
        (F.max(delay) / SECOND).alias("max_delay_seconds"),
    )
    return keep_current(daily_volume, lake, DAILY_VOLUME)


def monitor_sliding_window(
    events: DataFrame,
    lake: Lake,
    window_days: int = 7,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Compute each state's literacy rate and mean score over `window_days`, sliding by one day.

    The stream maintains daily totals that are then rolled up into windows, so each event is
    aggregated once instead of once per window.
    """
    score = F.col(SCORE)
    valid_events = filter_not_null(events, "sg_uf").filter(
        score.between(programme.lowest_score, programme.highest_score)
    )
    daily_scores = valid_events.groupBy(
        F.to_date("ts_envio").alias("send_day"), "sg_uf"
    ).agg(
        F.count("*").alias("events"),
        F.count_if(score >= programme.cutoff).alias("literate"),
        F.sum(score).alias("score_sum"),
    )
    window_starts = F.explode(
        F.sequence(F.date_sub("send_day", window_days - 1), "send_day")
    )
    return (
        keep_current(daily_scores, lake, DAILY_SCORES)
        .withColumn("window_start", window_starts)
        .groupBy("window_start", "sg_uf")
        .agg(
            F.sum("events").alias("events"),
            percent(F.sum("literate"), F.sum("events")).alias("rate"),
            (F.sum("score_sum") / F.sum("events")).alias("mean_score"),
        )
    )


def track_upload_sessions(
    events: DataFrame, lake: Lake, session_gap: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize each school's events, splitting on gaps longer than `session_gap` microseconds.

    Without a watermark, `session_window` must emit all sessions in every batch, and it sorts all of
    a school's events in one task. Instead, the stream aggregates into tumbling slots of length
    `session_gap`, so a slot never spans two sessions. Slots are then merged into sessions. With the
    default gap, a school has at most 48 slots per day, regardless of event volume.
    """
    slot = period_number(micros(F.col("ts_envio")), session_gap).alias("slot")
    slot_stats = (
        filter_not_null(events, "id_escola")
        .groupBy("id_escola", slot)
        .agg(
            F.min("ts_envio").alias("first_sent"),
            F.max("ts_envio").alias("last_sent"),
            F.count("*").alias("events"),
            F.count_if(F.col(OUTCOME) == 1).alias("literate"),
        )
    )
    school_window = Window.partitionBy("id_escola").orderBy("slot")
    gap = micros(F.col("first_sent")) - micros(F.lag("last_sent").over(school_window))
    return (
        keep_current(slot_stats, lake, SCHOOL_ACTIVITY)
        .withColumn("session", F.count_if(gap > session_gap).over(school_window))
        .groupBy("id_escola", "session")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("events").alias("events"),
            F.sum("literate").alias("literate"),
        )
        .drop("session")
    )


def track_coverage(
    events: DataFrame, lake: Lake, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Count events and estimate distinct students and schools per year and state, using sketches."""
    valid_events = filter_not_null(events, "sg_uf").filter(
        F.col("nu_ano_avaliacao").isin(*programme.stream_years)
    )
    coverage = valid_events.groupBy(*COVERAGE.keys).agg(
        F.count("*").alias("events"),
        distinct_estimate(distinct_sketch("id_aluno")).alias("students"),
        distinct_estimate(distinct_sketch("id_escola")).alias("schools"),
    )
    return keep_current(coverage, lake, COVERAGE)
