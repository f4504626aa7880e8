"""The command line: whole runs on CSV exports, scoring with saved models, and the ready-made analyses."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayline.errors import StaylineError
from stayline.jobs import imports, runs, tuning
from stayline.models.store import MODEL_KINDS, load_model
from stayline.queries.catalog import QUERIES
from stayline.session import get_or_create_session
from stayline.settings import DEFAULTS, STUDY, RunSettings
from stayline.sources.exports import check_files, read_lines, read_records
from stayline.sources.tables import write_table
from stayline.streaming.exports import ExportImport, stream_export_files

_CSV_COMMANDS = {
    "run": "explore, encode, split, train and evaluate",
    "study": "profile, train, and compare both models on training and test rows",
    "tune": "compare values of any parameters of both models, and save each kind's best",
    "profile": "count, summarise and correlate the columns of files whose schema is unknown",
    "import": "write the files as one typed table, with every column's type inferred",
    "check": "check that each file has good lines and all needed fields",
    "score": "score the exports with a model that a run has saved",
    "follow": "import the files that are new in a folder",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stayline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if it is not left to spark-submit"
    )
    parser.add_argument(
        "--log",
        help="append the log of a run's stages to this file instead of printing it",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, help_text in _CSV_COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "exports", help="a CSV file, a folder of them, or a glob pattern"
        )
        subparser.add_argument("--settings", help="a TOML file of run settings")
        subparser.add_argument(
            "--output", help="keep results and models below this folder"
        )
        if name != "follow":
            subparser.add_argument(
                "--multi-line",
                action="store_true",
                help="allow line breaks inside quoted fields",
            )
    subparsers.choices["score"].add_argument(
        "--model", choices=list(MODEL_KINDS), default="forest"
    )
    subparsers.choices["follow"].add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made analysis on a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=list(QUERIES), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write the result as Parquet to <output>/<name>"
    )
    subparsers.add_parser("list", help="list the ready-made analyses")
    return parser


def _settings(args: argparse.Namespace) -> RunSettings:
    settings = STUDY if args.command == "study" else DEFAULTS
    if args.settings:
        try:
            settings = settings.with_file(args.settings)
        except (OSError, TypeError, ValueError) as error:
            raise StaylineError(
                f"cannot use the settings in {args.settings}: {error}"
            ) from error
    return settings.under(args.output) if args.output else settings


def _run_csv_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = _settings(args)
    if args.command == "follow":
        job = ExportImport(spark, f"{settings.results_dir}/import", settings)
        job.start(
            stream_export_files(spark, args.exports), args.every
        ).awaitTermination()
        return job.result()
    lines = (read_records if args.multi_line else read_lines)(spark, args.exports)
    if args.command == "profile":
        return imports.profile_exports(lines, settings)
    if args.command == "import":
        return imports.import_inferred(lines, settings)
    if args.command == "tune":
        return tuning.tune(*runs.imported(lines, settings))
    if args.command == "check":
        return check_files(lines, settings)
    if args.command == "score":
        saved_models = load_model(spark, settings.models_dir, args.model, settings)
        return imports.score_exports(lines, saved_models, saved_models.settings)
    return (runs.study_run if args.command == "study" else runs.churn_run)(
        lines, settings
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return 0

    logging.basicConfig(
        filename=args.log, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("stayline").setLevel(logging.INFO)
    spark = get_or_create_session(args.master)
    try:
        if args.command == "query":
            result = QUERIES[args.name](spark, args.data_dir)
            if args.output:
                result = write_table(result, f"{args.output}/{args.name}")
        else:
            result = _run_csv_command(spark, args)
        result.show(truncate=40)
    except StaylineError as error:
        print(f"stayline: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
