"""Schemas, keys and code mappings for the lake's inputs.

Table and column names are in Portuguese to match the source files; see the README for a glossary.
Input files may contain undeclared columns, which are passed through.
"""

from collections.abc import Mapping
from dataclasses import dataclass

FEDERAL = "Federal"
STATE_RUN = "Estadual"
MUNICIPAL = "Municipal"
PRIVATE = "Privada"
PUBLIC = "Pública"

# School network codes used in the student files and the official results.
STUDENT_NETWORKS = {1: FEDERAL, 2: STATE_RUN, 3: MUNICIPAL, 4: PRIVATE}
RESULT_NETWORKS = {2: STATE_RUN, 3: MUNICIPAL, 5: PUBLIC}
PRIVATE_CODE = 4
INVALID_RESULT_CODE = 0

# Maps raw student columns to their names in the silver layer and downstream.
STUDENT_RENAMES = {
    "nu_ano_avaliacao": "ano",
    "sg_uf": "sigla_uf",
    "co_municipio": "id_municipio",
    "tp_dependencia": "rede",
    "tp_serie": "serie",
}

# Official score levels: level 0 is below the first bound, and level 8 is at or above the last.
LEVEL_BOUNDS = tuple(range(650, 826, 25))
LEVEL_COLUMNS = tuple(
    f"proporcao_aluno_nivel_{level}" for level in range(len(LEVEL_BOUNDS) + 1)
)

TARGET_PREFIX = "meta_alfabetizacao_"


def target_column(year: int) -> str:
    """Return the name of the literacy target column for `year`."""
    return f"{TARGET_PREFIX}{year}"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, eq=False)
class SourceTable:
    """Definition of a batch source table.

    Attributes:
        name: The table's folder name in the bronze and silver layers.
        columns: The declared column types, keyed by lowercase column name.
        key: The expected primary key after cleaning. It is audited but not enforced.
        year_column: The column that determines a raw row's year partition.
        long_name: The publisher's name for the file, if different from `name`.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    year_column: str = "ano"
    long_name: str | None = None

    @property
    def csv_types(self) -> dict[str, str]:
        """Column types for CSV reads. Targets may be fractional, so all are read as doubles."""
        return {
            name: "double" if name.startswith(TARGET_PREFIX) else dtype
            for name, dtype in self.columns.items()
        }

    @property
    def bronze(self) -> str:
        return f"bronze/{self.name}"

    @property
    def silver(self) -> str:
        return f"silver/{self.name}"


_RESULT_COLUMNS = {
    "ano": "int",
    "serie": "int",
    "rede": "int",
    "taxa_alfabetizacao": "double",
    "media_portugues": "double",
    **dict.fromkeys(LEVEL_COLUMNS, "double"),
}
_TARGET_COLUMNS = {
    "ano": "int",
    "rede": "string",
    **{target_column(year): "double" for year in range(2024, 2031)},
}
# The municipal and national files usually store the final target as an integer.
_INT_FINAL_TARGET_COLUMNS = {**_TARGET_COLUMNS, target_column(2030): "int"}

STUDENTS = SourceTable(
    "alunos",
    {
        "id_aluno": "bigint",
        "nu_ano_avaliacao": "int",
        "sg_uf": "string",
        "co_municipio": "bigint",
        "id_escola": "bigint",
        "tp_dependencia": "int",
        "tp_serie": "int",
        "in_presenca_lp": "int",
        "in_preenchimento_lp": "int",
        "vl_proficiencia_lp": "double",
        "in_alfabetizado": "double",
        "tx_observacao": "string",
    },
    key=("id_aluno", "ano"),
    year_column="nu_ano_avaliacao",
)
MUNICIPAL_RESULTS = SourceTable(
    "municipio",
    {"id_municipio": "bigint", **_RESULT_COLUMNS},
    key=("id_municipio", "rede", "ano"),
)
STATE_RESULTS = SourceTable(
    "uf", {"sigla_uf": "string", **_RESULT_COLUMNS}, key=("sigla_uf", "rede", "ano")
)
MUNICIPAL_TARGETS = SourceTable(
    "meta_municipio",
    {"id_municipio": "bigint", **_INT_FINAL_TARGET_COLUMNS},
    key=("id_municipio", "rede", "ano"),
    long_name="meta_alfabetizacao_municipio",
)
STATE_TARGETS = SourceTable(
    "meta_uf",
    {"sigla_uf": "string", **_TARGET_COLUMNS},
    key=("sigla_uf", "rede", "ano"),
    long_name="meta_alfabetizacao_uf",
)
NATIONAL_TARGETS = SourceTable(
    "meta_brasil",
    _INT_FINAL_TARGET_COLUMNS,
    key=("rede", "ano"),
    long_name="meta_alfabetizacao_brasil",
)

RESULT_TABLES = (MUNICIPAL_RESULTS, STATE_RESULTS)
TARGET_TABLES = (MUNICIPAL_TARGETS, STATE_TARGETS, NATIONAL_TARGETS)
SOURCE_TABLES = (STUDENTS, *RESULT_TABLES, *TARGET_TABLES)

# Event payload sent by a school for each assessed student.
EVENT_FIELDS = {
    "nu_ano_avaliacao": "int",
    "sg_uf": "string",
    "co_municipio": "bigint",
    "id_aluno": "bigint",
    "id_escola": "bigint",
    "vl_proficiencia_lp": "double",
    "in_alfabetizado": "int",
}
# Full event schema: event ID, producer and consumer timestamps (both UTC), and the payload.
EVENT_COLUMNS = {
    "id_evento": "bigint",
    "ts_envio": "timestamp_ntz",
    "ts_chegada": "timestamp_ntz",
    **EVENT_FIELDS,
}
# Key and ordering columns used to select each student's latest event.
EVENT_STUDENT_KEY = ("nu_ano_avaliacao", "id_aluno")
SEND_ORDER = ("ts_envio", "id_evento")

MESSAGE_COLUMNS = {
    "id_mensagem": "bigint",
    "ts_chegada": "timestamp_ntz",
    "corpo": "string",
}
