"""Tests for streams with history: micro-batch reads, event order, interruptions and key skew."""

import json
import random
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from cartilha.schemas import EVENT_FIELDS
from cartilha.sources.scratch import Scratch
from cartilha.streaming import rescoring
from tests.builders import START, make_event
from tests.support import stop

HOUR = timedelta(hours=1)


def test_event_pairs_for_one_student_are_distributed_across_tasks(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    num_events = 2400
    events = spark.range(num_events).selectExpr(
        "2025 AS nu_ano_avaliacao",
        "1 AS id_aluno",
        "id AS event",
        "double(id % 2) AS score",
        "id AS sent",
        "id % 100 > 0 AS is_fresh",
    )
    expected = [
        first * num_events + second
        for first, second in product(range(num_events), repeat=2)
        if first < second and (first + second) % 2 and (first % 100 or second % 100)
    ]
    with Scratch(spark) as scratch:
        pairs = rescoring.find_score_changes(scratch, events, within_days=7)
        partition_stats = pairs.groupBy(F.spark_partition_id()).agg(
            F.count("*"),
            F.sum(F.col("first_event") * num_events + F.col("second_event")),
        )
        _, counts, checksums = zip(*partition_stats.collect(), strict=True)
    assert (sum(counts), sum(checksums)) == (len(expected), sum(expected))
    assert len(counts) >= 6 and max(counts) < len(expected) / 3


def make_message(message_id, offset_hours, **fields):
    """Build a test message that arrives `offset_hours` hours after `START`."""
    event = make_event(message_id, **fields)
    body = json.dumps({name.upper(): event[name] for name in EVENT_FIELDS})
    return {
        "id_mensagem": message_id,
        "ts_chegada": START + offset_hours * HOUR,
        "corpo": body,
    }
