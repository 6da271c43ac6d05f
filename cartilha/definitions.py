"""Reference SQL definitions of the jobs.

Each package stores them in its `sql` directory, in DuckDB's dialect. They favour clarity over
speed, and the tests compare each job with its definition. `$name` references another definition.
"""

from pathlib import Path
from string import Template


def _find_sql_files(name: str) -> list[Path]:
    return list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))


def has_sql_definition(name: str) -> bool:
    """Check whether job `name` has a SQL definition. Estimates, samples and models have none."""
    return bool(_find_sql_files(name))


def load_sql_definition(name: str) -> str:
    """Load the definition `name` as a self-contained SQL query over the raw tables."""
    [path] = _find_sql_files(name)
    return expand_sql_references(path.read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Replace each `$name` in `sql` with the referenced definition as a subquery."""
    template = Template(sql)
    return template.substitute(
        {
            name: f"(\n{load_sql_definition(name)})"
            for name in template.get_identifiers()
        }
    )
