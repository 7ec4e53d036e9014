"""Run a corpus job on a folder of Parquet tables, and save its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spokeflow.catalog import get_area_jobs
from spokeflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_area_jobs("llm")
    parser = argparse.ArgumentParser(
        prog="python -m spokeflow.llm", description=__doc__
    )
    parser.add_argument("name", choices=jobs)
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds documents.parquet, labels.parquet, ...",
    )
    parser.add_argument(
        "--save", required=True, metavar="FOLDER", help="a new folder for the result"
    )
    args = parser.parse_args(argv)
    jobs[args.name](
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.save)


if __name__ == "__main__":
    main()
