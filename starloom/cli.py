"""Command-line interface for listing jobs, running a job or the full study, and inspecting stored tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from starloom.operators.loading import (
    load_archives,
    load_movie_files,
    load_rating_lines,
)
from starloom.plans import (
    bias_models,
    exploration,
    factor_models,
    holdouts,
    ingestion,
    preparation,
    streams,
    studies,
)
from starloom.session import build_session
from starloom.sources.folders import join_path
from starloom.sources.store import TableStore, changing, compact_small_files
from starloom.sources.text_files import read_lines
from starloom.study import StudySettings, run_study, run_text_study, summary

_JOB_MODULES = (
    ingestion,
    preparation,
    holdouts,
    exploration,
    bias_models,
    factor_models,
    studies,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_jobs().items():
        print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    job = get_jobs()[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, options.data_dir, options.output)
        if accepts_output_dir
        else job(spark, options.data_dir)
    )
    if options.output:
        with changing(spark, join_path(options.output, "result")) as transaction:
            result_df = transaction.replace(options.job, result_df)
    result_df.show()


def _run_study(options: argparse.Namespace) -> None:
    if options.tables and not options.movies:
        raise SystemExit("--tables goes with text files, so it needs --movies")
    spark = build_session(options.master)
    settings = StudySettings(
        **{field.name: getattr(options, field.name) for field in fields(StudySettings)}
    )
    if options.movies:
        run_text_study(
            spark,
            options.source,
            options.movies,
            options.output,
            options.tables,
            settings,
        )
    else:
        run_study(spark, options.source, options.output, settings)
    summary(spark, options.output).show()


def _add_study_settings(parser: argparse.ArgumentParser) -> None:
    for field in fields(StudySettings):
        is_multi_value = isinstance(field.default, tuple)
        defaults = field.default if is_multi_value else (field.default,)
        parser.add_argument(
            "--" + field.name.replace("_", "-"),
            type=type(defaults[0]),
            nargs="+" if is_multi_value else None,
            default=field.default,
            metavar="N",
            help="default: " + " ".join(f"{value:g}" for value in defaults),
        )


def _print_row_counts(store: TableStore) -> None:
    for name in store.names:
        print(f"{name:26} {store.read(name).count():>15,} rows")


def _load(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    if options.kind == "archives":
        _print_row_counts(load_archives(spark, options.source, options.output))
    elif options.kind == "movies":
        _print_row_counts(load_movie_files(spark, options.source, options.output))
    else:
        _print_row_counts(
            load_rating_lines(read_lines(spark, options.source), options.output)
        )


def _merge_files(options: argparse.Namespace) -> None:
    store = compact_small_files(build_session(options.master), options.folder)
    if not store.version:
        raise SystemExit(f"{options.folder} holds no stored tables")
    _print_row_counts(store)


def _show(options: argparse.Namespace) -> None:
    store = TableStore(build_session(options.master), options.folder)
    if not store.version:
        raise SystemExit(f"{options.folder} holds no stored tables")
    if not options.table:
        _print_row_counts(store)
    elif options.table in store.names:
        store.read(options.table).show(options.rows)
    else:
        raise SystemExit(
            f"{options.folder} holds no table {options.table}, only {', '.join(store.names)}"
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Rating analytics and prediction on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs, "list the jobs and what each returns")

    run_parser = add_command("run", _run_job, "run one job on a folder of tables")
    run_parser.add_argument("job", choices=get_jobs(), metavar="job")
    run_parser.add_argument(
        "data_dir", help="folder with ratings.parquet, movies.parquet and so on"
    )
    run_parser.add_argument(
        "--output", help="folder for the result and for the tables that the job stores"
    )

    study_parser = add_command(
        "study", _run_study, "run or resume the whole study on delivered files"
    )
    study_parser.add_argument(
        "source", help="folder of zip archives or, with --movies, of rating text files"
    )
    study_parser.add_argument("output")
    study_parser.add_argument("--movies", help="folder of catalogue text files")
    study_parser.add_argument(
        "--tables",
        help="folder with ratings.parquet and movies.parquet that the text files add to",
    )
    _add_study_settings(study_parser)

    load_parser = add_command(
        "load",
        _load,
        "store delivered zip archives, rating files or catalogue files as typed tables",
    )
    load_parser.add_argument("kind", choices=["archives", "ratings", "movies"])
    load_parser.add_argument("source", help="folder of the delivered files")
    load_parser.add_argument("output")

    merge_parser = add_command(
        "merge-files",
        _merge_files,
        "merge the small files that appended batches left in a folder",
    )
    merge_parser.add_argument("folder")

    show_parser = add_command(
        "show", _show, "list the tables that a job stored in a folder, or print one"
    )
    show_parser.add_argument("folder")
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    options.action(options)
