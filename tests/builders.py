"""Builders for small test datasets. All rows, names and messages are synthetic."""

import csv
import io
import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartilha import schemas

NAN = math.nan
START = datetime(2025, 12, 20, 8)

_CORRECTION_COLUMNS = {
    name: dtype
    for name, dtype in reversed(schemas.STUDENTS.columns.items())
    if name not in ("tp_serie", "tx_observacao")
}
COLUMNS = {
    **{table.name: table.columns for table in schemas.SOURCE_TABLES},
    "alunos_reenvio": {
        "id_reenvio": "bigint",
        "ts_reenvio": "timestamp_ntz",
        **_CORRECTION_COLUMNS,
    },
    "alunos_csv": {"id_arquivo": "bigint", "nu_linha": "bigint", "texto": "string"},
    "municipio_reenvio": schemas.MUNICIPAL_RESULTS.columns,
    "eventos": schemas.EVENT_COLUMNS,
    "mensagens": schemas.MESSAGE_COLUMNS,
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_TEXTS = (
    " padded ",
    'a "quoted", word',
    "back\\slash\\",
    'ends in \\"',
    "two\nlines",
    '"\n\n,\nfour lines"',
    "windows\r\nbreak",
    "# not a comment",
    " NA",
    "ação " * 3000,
)


def make_student(
    student_id,
    score=750.0,
    year=2024,
    state="AA",
    town=101,
    school=1,
    network=3,
    **others,
):
    """Build a row for a student marked present, deriving the literacy outcome from the score."""
    outcome = None if score is None else float(score >= 743)
    return {
        "id_aluno": student_id,
        "nu_ano_avaliacao": year,
        "sg_uf": state,
        "co_municipio": town,
        "id_escola": school,
        "tp_dependencia": network,
        "tp_serie": 2,
        "in_presenca_lp": 1,
        "in_preenchimento_lp": 1,
        "vl_proficiencia_lp": score,
        "in_alfabetizado": outcome,
        "tx_observacao": None,
    } | others


def make_correction(correction_id, day, *args, **kwargs):
    """Build a resubmitted student row, received on the given `day` of March 2025."""
    return {
        "id_reenvio": correction_id,
        "ts_reenvio": datetime(2025, 3, day),
    } | make_student(*args, **kwargs)


def make_event(
    event_id,
    pupil=1,
    score=750.0,
    sent=timedelta(),
    delay=timedelta(seconds=2),
    **others,
):
    """Build a 2025 result event that is sent at `START + sent` and arrives `delay` later."""
    return {
        "id_evento": event_id,
        "ts_envio": START + sent,
        "ts_chegada": START + sent + delay,
        "nu_ano_avaliacao": 2025,
        "sg_uf": "AA",
        "co_municipio": 101,
        "id_aluno": pupil,
        "id_escola": 1,
        "vl_proficiencia_lp": score,
        "in_alfabetizado": None if score is None else int(score >= 743),
    } | others


def result(location, year, network, rate, score=740.0):
    """Build an official result row for a municipality (integer ID) or a state (string code)."""
    key = "sigla_uf" if isinstance(location, str) else "id_municipio"
    return {
        key: location,
        "ano": year,
        "serie": 2,
        "rede": network,
        "taxa_alfabetizacao": rate,
        "media_portugues": score,
    }


def target(location, year, first_rate, final_rate=80, network=None):
    """Build a municipality or state target row, linear from `first_rate` to `final_rate`."""
    is_state = isinstance(location, str)
    yearly_targets = {
        schemas.target_column(2024 + offset): round(
            first_rate + (final_rate - first_rate) * offset / 6, 2
        )
        for offset in range(6)
    }
    return {
        "sigla_uf" if is_state else "id_municipio": location,
        "ano": year,
        "rede": network or ("Pública" if is_state else "Municipal"),
        **yearly_targets,
        schemas.target_column(2030): final_rate,
    }


def add_file(folder: str | Path, name: str, rows: Iterable[Mapping]) -> None:
    """Add one Parquet part file to an extract."""
    extract_dir = Path(folder, f"{name}.parquet")
    extract_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in COLUMNS[name].items()}
    )
    part_number = len(list(extract_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        extract_dir / f"part-{part_number}.parquet",
    )


def write_extracts(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all extracts to `folder` and return its path. Those not in `tables` are empty."""
    for name in COLUMNS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def write_deliveries(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the six source CSVs to `folder` with their published file names and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in schemas.SOURCE_TABLES:
        header = [
            name.upper() if table is schemas.STUDENTS else name
            for name in table.columns
        ]
        rows = [
            [row.get(name) for name in table.columns]
            for row in tables.get(table.name, [])
        ]
        with open(
            folder / f"{table.long_name or table.name}.csv",
            "w",
            encoding="utf-8",
            newline="",
        ) as file:
            csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(folder)


def make_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all extracts with nulls, NaNs, duplicates, invalid codes and municipality skew."""
    rng = random.Random(seed)
    state_by_town = {town: rng.choice(["AA", "BB", "CC"]) for town in range(-4, 26)}
    mean_score_by_town = {town: rng.gauss(745, 25) for town in state_by_town}

    def inject_nulls(row: dict, exclude: tuple = ()) -> dict:
        for name, value in row.items():
            if name not in exclude and rng.random() < 0.03:
                row[name] = (
                    rng.choice([None, NAN]) if isinstance(value, float) else None
                )
        return row

    def inject_nulls_and_duplicates(rows: list[dict]) -> list[dict]:
        rows = [inject_nulls(row) for row in rows]
        return rows + rng.choices(rows, k=len(rows) // 8 + 1)

    def generate_student() -> dict:
        town = 7 if rng.random() < 0.33 else rng.choice(list(state_by_town))
        school = (
            10 * town
            + rng.randrange(8 if town == 7 else 2)
            + (10 if rng.random() < 0.004 else 0)
        )
        score = (
            743.0
            if rng.random() < 0.05
            else round(
                rng.gauss(mean_score_by_town[town] + 150 * (school == 70), 45), 4
            )
        )
        return make_student(
            rng.randrange(4000),
            score,
            year=rng.choices([2022, 2023, 2024], [1, 10, 10])[0],
            state=(
                rng.choice(["aa", "BB ", "Ç"])
                if rng.random() < 0.01
                else state_by_town[town]
            ),
            town=town,
            school=school,
            network=rng.choices(
                [0, 1, 2, 3, 4, 9], [1, 2, 20, 40, 90 if school == 30 else 2, 1]
            )[0],
            in_presenca_lp=rng.choices([0, 1, 2], [10, 90, 1])[0],
            tx_observacao=rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.03 else None,
        )

    def generate_results(locations: Iterable, years: tuple) -> list[dict]:
        keys = [
            (location, year, network)
            for location in locations
            for year in years
            for network in (0, 2, 3, 5, 7)
        ]
        sampled_keys = rng.choices(keys, k=len(keys))
        return inject_nulls_and_duplicates(
            [result(*key, rng.choice([40.25, 61.5])) for key in sampled_keys]
        )

    def generate_targets(locations: Iterable, networks: list) -> list[dict]:
        keys = [
            (location, year)
            for location in locations
            for year in (2023, 2024, 2024, 2025)
        ]
        rows = [
            target(
                *key,
                round(rng.uniform(30, 78), 2),
                rng.choice([20, 80, 80, 120]),
                rng.choice(networks),
            )
            for key in keys
        ]
        return inject_nulls_and_duplicates(rows)

    submissions = []
    for _ in range(900):
        fields = {
            name: value
            for name, value in generate_student().items()
            if name in schemas.EVENT_FIELDS
        }
        fields |= {
            "nu_ano_avaliacao": rng.choices([2025, 2026, 2052], [20, 20, 1])[0],
            "id_aluno": rng.randrange(250),
            "in_alfabetizado": rng.choices(
                [int(fields["in_alfabetizado"]), 0, 2], [40, 1, 1]
            )[0],
            "vl_proficiencia_lp": rng.choices(
                [fields["vl_proficiencia_lp"], 0.0, 950.0], [40, 1, 1]
            )[0],
        }
        submissions.append(
            inject_nulls(fields)
            | {"sent": timedelta(days=rng.randrange(20), minutes=15 * rng.randrange(8))}
        )
    submissions += rng.choices(submissions, k=150)
    delays = [
        timedelta(microseconds=123),
        timedelta(hours=1),
        timedelta(days=12),
        timedelta(minutes=-5),
    ]

    corrections = [
        make_correction(correction_id, rng.randint(1, 3), 0)
        | generate_student()
        | {"id_aluno": rng.randrange(150)}
        for correction_id in range(250)
    ]
    return {
        "alunos": inject_nulls_and_duplicates(
            [generate_student() for _ in range(3000)]
        ),
        "alunos_reenvio": [
            inject_nulls(row, ("id_reenvio", "ts_reenvio")) for row in corrections
        ],
        "alunos_csv": _make_dirty_lines(rng, [generate_student() for _ in range(120)]),
        "municipio": generate_results(state_by_town, (2022, 2023, 2024)),
        "municipio_reenvio": generate_results(state_by_town, (2024,)),
        "uf": generate_results(["AA", "BB", "DD"], (2023, 2024)),
        "meta_municipio": generate_targets(
            state_by_town, [None, None, None, "Estadual", "municipal"]
        ),
        "meta_uf": generate_targets(["AA", "BB", "CC"], [None, None, None, "Publica"]),
        "meta_brasil": generate_targets(["BR"], [None]),
        "eventos": [
            make_event(event_id, delay=rng.choice(delays), **submission)
            for event_id, submission in enumerate(submissions)
        ],
        "mensagens": _make_dirty_messages(rng, submissions[:80]),
    }


def _make_dirty_lines(rng: random.Random, students: list[dict]) -> list[dict]:
    """Generate lines for CSV files in several layouts, some deliberately malformed."""

    def to_csv_line(values: list, quoting: int) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue().replace("\n", " ").replace("\r", " ")

    records = []
    for file_id in range(5):
        columns = rng.sample(
            [*schemas.STUDENTS.columns, "co_caderno"], rng.randint(8, 13)
        )
        quoting = csv.QUOTE_ALL if file_id % 2 else csv.QUOTE_MINIMAL
        lines = [
            "\N{BYTE ORDER MARK}" * (file_id < 2)
            + to_csv_line([name.upper() for name in columns], quoting)
        ]
        for row in students[: 40 * file_id]:
            values = [row.get(name, "C1") for name in columns]
            if rng.random() < 0.3:
                values[rng.randrange(len(values))] = rng.choice(
                    ["NA", "null", "", "7,5", "n/d"]
                )
            output_values = rng.choices(
                [values, values[:3], [*values, "x"], []], [20, 1, 1, 1]
            )[0]
            lines.append(to_csv_line(output_values, quoting))
        records += [
            {"id_arquivo": file_id, "nu_linha": line_number, "texto": line}
            for line_number, line in enumerate(lines, file_id + 1)
        ]
    return records[::-1]


def _make_dirty_messages(rng: random.Random, submissions: list[dict]) -> list[dict]:
    """Generate messages with JSON bodies, some deliberately malformed."""
    bodies = [
        None,
        "",
        "null",
        "[1, 2]",
        "ping",
        "{}",
        '[{"ID_ALUNO": 1}]',
        '{"ID_ALUNO": 1} trailing',
        '{"id_aluno": 1}',
    ]
    for submission in submissions:
        fields = {
            name.upper(): submission[name]
            for name in schemas.EVENT_FIELDS
            if submission[name] is not NAN
        }
        overrides = rng.choice(
            [
                {},
                {},
                {"ID_ESCOLA": "anexo"},
                {"VL_PROFICIENCIA_LP": "7,5"},
                {"X": {"ID_ALUNO": 0}},
            ]
        )
        body = json.dumps(fields | overrides, indent=rng.choice([None, 1]))
        bodies.append(body[:-7] if rng.random() < 0.1 else body)
    return [
        {"id_mensagem": message_id, "ts_chegada": START, "corpo": body}
        for message_id, body in enumerate(bodies)
    ]
