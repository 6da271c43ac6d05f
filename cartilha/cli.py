"""Command-line interface: `python -m cartilha <command>`."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartilha import catalog
from cartilha.errors import LakeError
from cartilha.plans import batch, bronze, corrections, gold, migration, silver
from cartilha.plans.inputs import EVENT_TABLE, Source
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.quality import duplicates
from cartilha.quality.inventory import build_inventory
from cartilha.session import start_session
from cartilha.sources.extracts import read_extract
from cartilha.sources.lake import Lake
from cartilha.streaming import monitoring, results
from cartilha.streaming.compaction import compact_events
from cartilha.streaming.sinks import drop_old_versions


class Commands:
    """CLI handlers, one method per command. Each returns the DataFrames to print."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        self.lake = Lake.at(spark, options.lake)
        self.programme = options.programme
        self.years = options.years or self.programme.years

    def run(self) -> list[DataFrame]:
        """Run all batch stages, from the six CSV deliveries to gold."""
        options = self.options
        batch.run_batch(
            self.lake,
            options.input,
            self.years,
            strict=not options.lenient,
            cluster=options.cluster,
            run_id=options.run_id,
            programme=self.programme,
        )
        return [gold.summarize_gold_tables(self.lake)]

    def ingest(self) -> list[DataFrame]:
        """Ingest the six deliveries into bronze."""
        ingest_fn = bronze.ingest_extracts if self.options.parquet else bronze.ingest
        ingest_fn(self.lake, self.options.input, self.years)
        return [build_inventory(self.lake, ["bronze"]).drop("null_cells", "students")]

    def migrate(self) -> list[DataFrame]:
        """Migrate the bronze layer of a legacy lake written with pandas."""
        return [
            migration.migrate_bronze(Lake(self.spark, self.options.input), self.lake)
        ]

    def clean(self) -> list[DataFrame]:
        """Clean the bronze tables and write them to silver."""
        options = self.options
        return [
            silver.clean_layer(
                self.lake, self.years, not options.lenient, options.cluster
            )
        ]

    def integrate(self) -> list[DataFrame]:
        """Enrich the silver student table with the official municipal results."""
        silver.integrate_layer(self.lake, self.years, not self.options.lenient)
        return []

    def gold(self) -> list[DataFrame]:
        """Build the four indicator tables from silver."""
        gold.build_layer(self.lake, self.years, self.programme, self.options.guard)
        return [gold.summarize_gold_tables(self.lake)]

    def audit(self) -> list[DataFrame]:
        """Report duplicate rows and keys in silver."""
        examples = duplicates.silver_duplicate_examples(
            self.spark, self.lake, years=self.years
        )
        return [duplicates.audit_duplicates(self.lake, self.years), examples]

    def inventory(self) -> list[DataFrame]:
        """Report counts for each table and year in the lake."""
        return self._deliver(build_inventory(self.lake).drop("null_cells"))

    def members(self) -> list[DataFrame]:
        """List each state's municipalities from the students' CSV delivery."""
        return self._deliver(
            bronze.municipalities_by_state(self.spark, self.options.input)
        )

    def correct(self) -> list[DataFrame]:
        """Merge corrected student results into bronze and refresh the municipal counts."""
        corrections_df = read_extract(
            self.spark, self.options.input, corrections.EXTRACT
        )
        return self._deliver(
            corrections.apply_corrections(
                self.lake, corrections_df, self.years, self.options.recount
            )
        )

    def compact(self) -> list[DataFrame]:
        """Compact small event files and drop superseded rows. Stop all streams first."""
        for table in (*results.KEYED_TABLES, *monitoring.KEYED_TABLES):
            drop_old_versions(self.lake, table)
        return [compact_events(self.lake)] if self.lake.has(EVENT_TABLE) else []

    def report(self) -> list[DataFrame]:
        """Compute a report from a lake or from a folder of extracts."""
        source = self.options.input or self.lake
        return self._call(catalog.REPORTS[self.options.name], source, self.lake.root)

    def delivery(self) -> list[DataFrame]:
        """Inspect or load a supplementary delivery."""
        return self._call(
            catalog.DELIVERY_JOBS[self.options.name], self.options.input, self.lake.root
        )

    def stream(self) -> list[DataFrame]:
        """Run a streaming job on the events that have arrived since the last run."""
        return self._call(
            catalog.STREAM_JOBS[self.options.name], self.options.input, self.lake.root
        )

    def _call(
        self, job: Callable[..., DataFrame], source: Source, lake_root: str
    ) -> list[DataFrame]:
        available_kwargs = {"lake_root": lake_root, "programme": self.programme}
        job_kwargs = {
            name: value
            for name, value in available_kwargs.items()
            if name in inspect.signature(job).parameters
        }
        return self._deliver(job(self.spark, source, **job_kwargs))

    def _deliver(self, result: DataFrame) -> list[DataFrame]:
        if not self.options.output:
            return [result]
        result.write.parquet(self.options.output)
        return []


def _load_programme(path: str) -> Programme:
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    return Programme(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
    )


_OPTIONS = {
    "input": {"required": True, "help": "folder of the deliveries or extracts"},
    "lake": {"required": True, "help": "root of the lake, as a path or Hadoop URI"},
    "years": {
        "type": int,
        "nargs": "+",
        "help": "years to process; by default the programme's",
    },
    "lenient": {
        "action": "store_true",
        "help": "work around missing outcomes and conflicting official results",
    },
    "cluster": {
        "action": "store_true",
        "help": "store silver students by municipality; pays off for large lakes",
    },
    "run-id": {
        "help": "a name for this delivery; a restart with it skips finished stages"
    },
    "parquet": {
        "action": "store_true",
        "help": "the deliveries are Parquet extracts, not CSV",
    },
    "guard": {
        "action": "store_true",
        "help": "stop if a lookup would repeat an indicator row",
    },
    "recount": {
        "action": "store_true",
        "help": "rebuild the counts first, as needed after a new main delivery",
    },
    "output": {
        "help": "a new folder for the whole result as Parquet, instead of printing its first rows"
    },
}
_COMMANDS = {
    "run": ("input", "lake", "years", "lenient", "cluster", "run-id"),
    "ingest": ("input", "lake", "years", "parquet"),
    "migrate": ("input", "lake"),
    "clean": ("lake", "years", "lenient", "cluster"),
    "integrate": ("lake", "years", "lenient"),
    "gold": ("lake", "years", "guard"),
    "audit": ("lake", "years"),
    "inventory": ("lake", "output"),
    "members": ("input", "output"),
    "correct": ("input", "lake", "years", "recount", "output"),
    "compact": ("lake",),
    "report": ("output",),
    "delivery": ("input", "lake", "output"),
    "stream": ("input", "lake", "output"),
}
_CATALOGS = {
    "report": catalog.REPORTS,
    "delivery": catalog.DELIVERY_JOBS,
    "stream": catalog.STREAM_JOBS,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Commands that take a job name list the jobs in their help."""
    parser = argparse.ArgumentParser(
        "cartilha", description="A Spark lake of child literacy indicators."
    )
    parser.add_argument(
        "--programme",
        type=_load_programme,
        default=DEFAULT_PROGRAMME,
        help="JSON file of programme settings",
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="the most rows to print of a table"
    )
    parser.set_defaults(lake=None, years=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, options in _COMMANDS.items():
        summary, jobs = getattr(Commands, name).__doc__, _CATALOGS.get(name, {})
        jobs_help = "\n".join(
            f"{job:30}{function.__doc__.splitlines()[0]}"
            for job, function in jobs.items()
        )
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=jobs_help,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        if jobs:
            subparser.add_argument(
                "name", choices=jobs, metavar="name", help="one of the names below"
            )
        if name == "report":
            source_group = subparser.add_mutually_exclusive_group(required=True)
            for option in ("input", "lake"):
                source_group.add_argument(f"--{option}", help=_OPTIONS[option]["help"])
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a `LakeError`."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartilha").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(
        f"cartilha {options.command}"
    )
    try:
        for df in getattr(Commands(spark, options), options.command)():
            df.show(options.rows, truncate=60)
    except LakeError as error:
        print(f"cartilha {options.command}: {error}", file=sys.stderr)
        return 1
    return 0
