"""Tests for migrating a synthetic legacy lake written with pandas."""

import pandas as pd
import pytest

from cartilha import Lake
from cartilha.errors import MigrationError
from cartilha.plans.migration import migrate_bronze
from cartilha.schemas import SOURCE_TABLES, STUDENTS
from tests.builders import result, make_student, target
from tests.support import assert_rows, list_parquet_files

OTHER_TABLES = {
    "municipio": result(101, 2024, 3, 50.0),
    "uf": result("AA", 2024, 3, 50.0),
}


def make_legacy_lake(spark, root, students):
    for table in SOURCE_TABLES:
        row = OTHER_TABLES.get(table.name) or target(
            "AA" if "uf" in table.name else 101, 2024, 50.0
        )
        pdf = pd.DataFrame([row], index=[7])[
            [name for name in table.columns if name in row]
        ]
        if table is STUDENTS:
            pdf = pd.DataFrame(students, index=[9, 4, 2][: len(students)]).rename(
                columns=str.upper
            )
        partition_dir = root / "bronze" / (table.long_name or table.name) / "year=2024"
        partition_dir.mkdir(parents=True)
        pdf.to_parquet(partition_dir / "all.parquet")
    return Lake(spark, str(root))


def test_migration_restores_schema_and_preserves_unknown_columns(spark, lake, tmp_path):
    students = [
        make_student(id_, tx_observacao=" x", caderno=2.5) for id_ in (1, 1, None)
    ]
    legacy = make_legacy_lake(spark, tmp_path / "old", students)
    legacy_files = list_parquet_files(legacy.root)
    assert_rows(
        migrate_bronze(legacy, lake).where("table_name = 'alunos'"),
        [("alunos", 2024, 3, 2, 1, 13, 8)],
    )
    migrated = lake.read_years(STUDENTS.bronze, [2024])
    assert dict(migrated.dtypes) == {**STUDENTS.columns, "caderno": "double"}
    assert_rows(migrated, [row.values() for row in students])
    assert list_parquet_files(legacy.root) == legacy_files


@pytest.mark.parametrize("grade", [2.5, 3e9])
def test_lossy_cast_aborts_migration_before_any_write(spark, lake, tmp_path, grade):
    legacy = make_legacy_lake(
        spark, tmp_path / "old", [make_student(1, tx_observacao="", tp_serie=grade)]
    )
    with pytest.raises(MigrationError, match="alunos of 2024 .* in tp_serie$"):
        migrate_bronze(legacy, lake)
    assert not lake.has("bronze")
