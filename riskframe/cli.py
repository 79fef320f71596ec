"""The command line: build a model, score rows with it, or run a ready-made job."""

import argparse
import inspect
import json
import logging
import sys
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskframe.config import BuildSettings
from riskframe.errors import InputError, TrainingError
from riskframe.jobs.catalog import get_all_jobs
from riskframe.operators.validation import resolve_features
from riskframe.plans.build import build_from_csv, build_model
from riskframe.plans.score import score_deliveries
from riskframe.session import create_session
from riskframe.sources.csv_records import LABEL_VALUES
from riskframe.sources.model_store import ModelBundle
from riskframe.sources.storage import read_parquet, create_scratch_dir


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Input and training errors print a message and return 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    try:
        options.command(options)
    except (InputError, TrainingError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    spark_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--multiline",
        action="store_true",
        help="quoted fields of CSV files may hold line breaks",
    )

    build = subparsers.add_parser(
        "build",
        parents=[spark_parser, csv_parser],
        help="build, save and report a model",
    )
    build.add_argument(
        "input", help="a CSV file, a folder of them, or with --keys a Parquet table"
    )
    build.add_argument("output", help="the folder for models and reports")
    build.add_argument(
        "--label", required=True, help="the column that tells good borrowers from bad"
    )
    build.add_argument(
        "--label-values", nargs=2, metavar=("GOOD", "BAD"), help="by default 0 and 1"
    )
    build.add_argument(
        "--keys", nargs="+", help="the columns that identify a row of a Parquet table"
    )
    build.add_argument(
        "--features", nargs="+", help="the features; by default all other columns"
    )
    build.add_argument(
        "--exclude",
        nargs="+",
        default=[],
        help="columns to leave out, unless --features is given",
    )
    build.add_argument(
        "--settings",
        type=Path,
        help="a TOML file with the settings that differ from the defaults",
    )
    build.set_defaults(command=_build_command)

    score = subparsers.add_parser(
        "score",
        parents=[spark_parser, csv_parser],
        help="score raw rows with a saved model",
    )
    score.add_argument("model", help="the folder of a saved model")
    score.add_argument(
        "input",
        help="a Parquet table, or with --csv CSV files, holding the model's raw features",
    )
    score.add_argument(
        "--csv",
        action="store_true",
        help="read CSV files, as for any input that ends in .csv",
    )
    score.add_argument(
        "--keep",
        nargs="+",
        default=[],
        help="columns of the CSV files to copy into the result",
    )
    score.add_argument(
        "--save",
        help="a new Parquet folder for the result; by default its first rows are shown",
    )
    score.set_defaults(command=_score_command)

    run = subparsers.add_parser(
        "run", parents=[spark_parser], help="run a ready-made job"
    )
    run.add_argument(
        "job",
        choices=get_all_jobs(),
        metavar="job",
        help="one of those that `riskframe jobs` lists",
    )
    run.add_argument("data_dir", help="the folder of the lender's tables")
    run.add_argument(
        "--output-dir", help="where the job keeps its reports, models or stream state"
    )
    run.add_argument(
        "--save",
        help="a new Parquet folder for the result; by default its first rows are shown",
    )
    run.set_defaults(command=_run_command)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _build_command(options: argparse.Namespace) -> None:
    settings = _read_settings(options.settings) if options.settings else BuildSettings()
    spark = _create_session_from_options(options)
    if options.keys:
        df = read_parquet(spark, options.input)
        features = resolve_features(
            df.columns,
            options.label,
            options.features,
            [*options.keys, *options.exclude],
        )
        build = build_model(
            df,
            options.keys,
            features,
            options.label,
            options.output,
            settings,
            options.label_values,
        )
    else:
        build = build_from_csv(
            spark,
            options.input,
            options.label,
            options.output,
            options.features,
            options.exclude,
            label_values=options.label_values or LABEL_VALUES,
            settings=settings,
            multiline=options.multiline,
        )
    summary = {
        "model_family": build.bundle.name,
        "test_auc": build.test_auc,
        "threshold": build.bundle.threshold,
        "selected_features": build.selection.features,
        "model_path": build.model_path,
        "report_path": build.report.path,
    }
    print(json.dumps(summary, indent=2, ensure_ascii=False))


def _score_command(options: argparse.Namespace) -> None:
    spark = _create_session_from_options(options)
    bundle = ModelBundle.load(spark, options.model)
    if options.csv or options.input.lower().endswith(".csv"):
        output_dir = options.save or create_scratch_dir(spark, "scored-files")
        scored_df = score_deliveries(
            spark,
            options.input,
            bundle,
            output_dir,
            options.keep,
            multiline=options.multiline,
        )
        if not options.save:
            _write_or_show(scored_df, None)
    else:
        _write_or_show(bundle.score(read_parquet(spark, options.input)), options.save)


def _run_command(options: argparse.Namespace) -> None:
    job = get_all_jobs()[options.job]
    if options.output_dir and "output_dir" not in inspect.signature(job).parameters:
        raise InputError(
            f"{options.job} keeps no files of its own; use --save for its result"
        )
    job_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    _write_or_show(
        job(_create_session_from_options(options), options.data_dir, **job_kwargs),
        options.save,
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def _read_settings(path: Path) -> BuildSettings:
    try:
        return BuildSettings.from_tables(tomllib.loads(path.read_text()))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise InputError(f"cannot read the settings in {path}: {error}") from None


def _create_session_from_options(options: argparse.Namespace) -> SparkSession:
    if malformed := [setting for setting in options.conf if "=" not in setting]:
        raise InputError(f"--conf takes KEY=VALUE, not {malformed[0]}")
    return create_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=40)
