"""CLI for the corpus jobs: `python -m cartilha.llm <job> --input <dir> --output <dir>`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartilha.llm.jobs import JOBS
from cartilha.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "cartilha.llm",
        description="Prepare a text corpus for training language models.",
        epilog="\n".join(
            f"{name:20}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the names below"
    )
    parser.add_argument("--input", required=True, help="folder of the Parquet tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--files", help="a new folder for the job's archives or token files"
    )
    options = parser.parse_args(argv)
    job = JOBS[options.job]
    job_kwargs = {"folder": options.files} if options.files else {}
    if not job_kwargs.keys() <= inspect.signature(job).parameters.keys():
        parser.error(f"{options.job} writes no files of its own")
    spark = SparkSession.getActiveSession() or start_session(f"cartilha {options.job}")
    job(spark, options.input, **job_kwargs).write.parquet(options.output)


if __name__ == "__main__":
    main()
