"""CSV ingestion tests using synthetic files, some of them deliberately malformed."""

import csv
import gzip
import io
import random
import re
import tracemalloc
from itertools import product

import pytest
from pyspark.sql import functions as F

from cartilha.errors import MissingDataError
from cartilha.plans import bronze, extra_sittings, gold
from cartilha.plans.batch import run_batch
from cartilha.sources.csv_files import read_csv, write_csv
from cartilha.sources.csv_splits import Split
from tests.builders import (
    EDGE_CASE_TEXTS,
    make_student,
    target,
    write_deliveries,
    write_extracts,
)
from tests.support import assert_rows, physical_plan

TYPES = {"id": "int", "score": "double", "note": "string"}


def test_round_trip_preserves_special_characters(spark, tmp_path):
    symbols = ' \t\r\n,"\\#a'
    symbol_strings = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(symbols, repeat=length)
    ]
    notes = [*EDGE_CASE_TEXTS, *symbol_strings, None]
    rows = [(row_id, 0.1 * row_id, note) for row_id, note in enumerate(notes)]
    write_csv(
        spark.createDataFrame(rows, "id int, score double, note string"),
        str(tmp_path / "out"),
    )
    assert_rows(read_csv(spark, str(tmp_path / "out"), TYPES), rows, 0)


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\N{BYTE ORDER MARK}ID,SCORE\n1,NA\n2.0,7.5\n", encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text('"note","id"\r\n"NULL",3\r\nok,N/A\r\n')
    (tmp_path / "c.csv").write_text("id,score\n")
    (tmp_path / "d.csv").write_text("")
    expected = [(1, None, None), (2, 7.5, None), (3, None, None), (None, None, "ok")]
    assert_rows(read_csv(spark, str(tmp_path), TYPES), expected)


def test_infers_undeclared_column_types_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "whole,gaps,late.text\n" + "1,2,3\n" * 500 + "4,NA,x\n"
    )
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("whole", "bigint"),
        ("gaps", "double"),
        ("late.text", "string"),
    ]


@pytest.mark.parametrize("split_bytes", [5, None])
@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ('1,"7,5"', "score holds"),
        ("1.5,2", "id holds"),
        ("1,2,3", "Expected 2 columns"),
    ],
)
def test_malformed_line_raises(spark, tmp_path, line, complaint, split_bytes):
    (tmp_path / "a.csv").write_text(f"id,score\n{line}\n")
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), TYPES, split_bytes=split_bytes).collect()


@pytest.mark.parametrize("split_bytes", [5, None])
def test_unclosed_quote_raises_instead_of_merging_lines(spark, tmp_path, split_bytes):
    (tmp_path / "a.csv").write_text('id,note\n1,"open\n2,next\n')
    with pytest.raises(Exception, match="never closed"):
        read_csv(spark, str(tmp_path), TYPES, split_bytes=split_bytes).collect()


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(MissingDataError):
        read_csv(spark, str(tmp_path / "none.csv"))


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_reads_large_multiline_file_in_parallel(spark, tmp_path, ending):
    rng = random.Random(0)
    multi_split_note = 'line, "quoted"\n\n' * 300
    notes = [*rng.choices(EDGE_CASE_TEXTS[:-1], k=600), multi_split_note, "last"]
    rows = [(note, row_id, note) for row_id, note in enumerate(notes)]
    with open(tmp_path / "large.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [("note", "id", "again"), *rows, ()]
        )
    df = read_csv(spark, str(tmp_path), TYPES | {"again": "string"}, split_bytes=1000)
    assert_rows(df, rows)
    assert df.select(F.spark_partition_id()).distinct().count() >= 8
    assert "Exchange" not in physical_plan(df).partition("MapInArrow")[0]


def make_malformed_csv(rng):
    """Generate CSV text with stray quotes, mixed line endings and optional leading blank lines."""
    line_endings = ["\n", "\r", "\r\n", "\n\n"]
    fields = [
        "",
        "é",
        '5" ruler',
        'a""',
        '"x,y"',
        '"\r"',
        '"1\r\n\n""2"",\n"',
        '"a"b"',
        ' "',
        '""',
    ]
    records = [",".join(rng.choices(fields, k=rng.randint(1, 3))) for _ in range(8)]
    prefix = rng.choice(["", "\N{BYTE ORDER MARK}"]) + "".join(
        rng.choices(line_endings, k=rng.randint(0, 2))
    )
    lines = [rng.choice(["a,b,c", '"a",b,"c"']), *records]
    return (
        prefix
        + "".join(line + rng.choice(line_endings) for line in lines)
        + rng.choice(["", "last"])
    )


def parse_reference_rows(text):
    records = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    return [(*record, "", "")[:3] for record in records if record][1:]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 20, 1000])
def test_splits_of_any_size_match_stdlib_csv_reader(tmp_path, size):
    rng = random.Random(size)
    path = tmp_path / "a.csv"
    for _ in range(min(8 * size, 80)):
        text = make_malformed_csv(rng)
        file_size = path.write_bytes(text.encode())
        rows = []
        in_quotes = False
        for start in range(0, file_size, size):
            split = Split(path.as_uri(), start, size, in_quotes)
            rows += [
                tuple(row.values())
                for batch in split.rows([*"abc"])
                for row in batch.to_pylist()
            ]
            in_quotes = split.quote_outcomes()[in_quotes]
        assert sorted(rows) == sorted(parse_reference_rows(text)), repr(text)


@pytest.mark.parametrize("split_bytes", [25, 90, None])
def test_plain_and_compressed_files_are_read_together_at_any_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    texts = [make_malformed_csv(rng) for _ in range(4)] + ["\n\r\n"]
    for index, text in enumerate(texts):
        (tmp_path / f"plain {index}.csv").write_bytes(text.encode())
        (tmp_path / f"{index}.csv.gz").write_bytes(gzip.compress(text.encode()))
    assert_rows(
        read_csv(
            spark,
            str(tmp_path),
            dict.fromkeys("abc", "string"),
            split_bytes=split_bytes,
        ),
        [
            [value or None for value in row]
            for text in texts * 2
            for row in parse_reference_rows(text)
        ],
    )


def test_batch_handles_short_lines_gzip_and_fractional_targets(
    lake, tmp_path, monkeypatch
):
    folder = tmp_path / "csv"
    write_deliveries(
        folder, alunos=[make_student(1)], meta_municipio=[target(101, 2024, 60, 80.5)]
    )
    header = (folder / "alunos.csv").read_text().splitlines()[0]
    short_line = "2,2024,AA,101,1,3,2,1,1,700.0,0"
    (folder / "alunos.csv.gz").write_bytes(
        gzip.compress(f"\n{header}\n{short_line}\n".encode())
    )
    original_land, plans = bronze.land, {}

    def land_spy(lake, table, df, years):
        plans[table.name] = physical_plan(df) if table.name == "alunos" else ""
        return original_land(lake, table, df, years)

    monkeypatch.setattr(bronze, "land", land_spy)
    run_batch(lake, str(folder))
    scorecard_df = lake.read(gold.MUNICIPALITIES)
    assert_rows(
        scorecard_df.select("taxa_real_calculada", "meta_mun_alf_2030"), [(50.0, 80.5)]
    )
    # A strict run writes the already validated student rows without re-parsing the CSV.
    assert "MapInArrow" not in plans["alunos"]


def test_state_lookup_parses_only_two_columns(spark, tmp_path):
    students = [
        make_student(1, town=102),
        make_student(2),
        make_student(3, year=2019),
        make_student(4, state="aa", town=None),
        make_student(5, state=None),
    ]
    lookup_df = bronze.municipalities_by_state(
        spark, write_deliveries(tmp_path, alunos=students)
    )
    assert_rows(lookup_df, [("AA", [101, 102], 2), ("aa", [], 0)])
    assert re.search(
        r"MapInArrow .*\[sg_uf#\d+, co_municipio#\d+]", physical_plan(lookup_df)
    )


def test_rejected_lines_are_quarantined_with_raw_text(spark, lake, tmp_path):
    raw_lines = [
        "SG_UF,ID_ALUNO,TP_SERIE",
        "AA,1,2",
        "",
        "BB",
        "CC,3,2,extra",
        "DD,four,2",
        "EE,5,3000000000",
    ]
    line_records = [
        {"id_arquivo": 9, "nu_linha": line_number, "texto": text}
        for line_number, text in enumerate(raw_lines, start=1)
    ]
    loaded_df = extra_sittings.load_student_files(
        spark, write_extracts(tmp_path, alunos_csv=line_records), lake.root
    )
    assert_rows(
        loaded_df.select("nu_linha", "sg_uf", "id_aluno", "id_escola"),
        [(2, "AA", 1, None), (4, "BB", None, None)],
    )
    expected_rejects = [
        (9, 5, raw_lines[4], "overlong"),
        (9, 6, raw_lines[5], "bad_number"),
        (9, 7, raw_lines[6], "bad_number"),
    ]
    assert_rows(lake.read(extra_sittings.QUARANTINE_TABLE), expected_rejects)


def test_padding_short_lines_uses_bounded_memory(tmp_path):
    file = tmp_path / "short.csv"
    file.write_text(
        "id,score,note\n" + "1234567890,743.0000000000000000000000\n" * 250_000
    )
    tracemalloc.start()
    try:
        row_count = sum(
            len(batch) for batch in Split(file.as_uri(), 0, None).rows(list(TYPES))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert row_count == 250_000
    assert peak_bytes < 12 << 20
