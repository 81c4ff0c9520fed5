"""Command-line interface to list or run jobs, build a submission from JSON files, or blend stored scores."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from segue import jobs
from segue.plans.staged import export_scores, run_stages
from segue.session import build_session
from segue.settings import DEFAULT_DIVISORS, Settings
from segue.sources.submission import DEFAULT_HEADER


def get_table_jobs() -> dict[str, Callable]:
    """Return the public job functions that take a ``data_dir`` parameter, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(jobs.__path__)
        if info.name != "common"
    )
    modules = (
        importlib.import_module(f"{jobs.__name__}.{module_name}")
        for module_name in module_names
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="segue", description="Playlist continuation on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list)

    run = subparsers.add_parser(
        "run", help="run one job over a folder of Parquet tables"
    )
    run.add_argument("job", choices=get_table_jobs(), metavar="JOB")
    run.add_argument(
        "--data", required=True, help="folder that holds the tables as NAME.parquet"
    )
    run.add_argument(
        "--store",
        help="folder for the tables, models and stream progress that the job keeps",
    )
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    run.set_defaults(action=_run)

    defaults = Settings()
    submit = subparsers.add_parser(
        "submit", help="go from folders of JSON files to the exported text"
    )
    submit.add_argument(
        "--corpus", required=True, help="folder or pattern of the corpus files"
    )
    submit.add_argument(
        "--queries", required=True, help="folder or pattern of the query files"
    )
    submit.add_argument(
        "--store",
        required=True,
        help="folder for the stages; a stopped run resumes from it",
    )
    submit.add_argument(
        "--output",
        required=True,
        help="folder for the text: new, empty, or an earlier export",
    )
    submit.add_argument(
        "--header", default=DEFAULT_HEADER, help="first line of the text"
    )
    submit.add_argument(
        "--numerator",
        type=int,
        default=defaults.numerator,
        help="of the rarity factors",
    )
    submit.add_argument(
        "--pool-size",
        type=int,
        default=defaults.pool_size,
        help="tracks in the popularity pool",
    )
    submit.add_argument(
        "--list-length", type=int, default=defaults.list_length, help="tracks per query"
    )
    submit.add_argument(
        "--clean-titles",
        action="store_true",
        help="strip links and punctuation from titles",
    )
    submit.add_argument(
        "--divisor",
        nargs=2,
        action="append",
        default=[],
        metavar=("SIGNAL", "VALUE"),
        help="set a signal's divisor, switching it on if need be",
    )
    submit.set_defaults(action=_submit)

    blend = subparsers.add_parser(
        "blend", help="export the blend of score tables that are already stored"
    )
    blend.add_argument(
        "--table", nargs=2, action="append", required=True, metavar=("PATH", "DIVISOR")
    )
    blend.add_argument(
        "--queries",
        required=True,
        help="Parquet table of the queries, whose tracks are left out",
    )
    blend.add_argument(
        "--output",
        required=True,
        help="folder for the text: new, empty, or an earlier export",
    )
    blend.add_argument(
        "--header", default=DEFAULT_HEADER, help="first line of the text"
    )
    blend.add_argument(
        "--list-length", type=int, default=defaults.list_length, help="tracks per query"
    )
    blend.set_defaults(action=_blend)
    return parser


def _list(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:34}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in sorted(get_table_jobs().items())
        )
    )


def _run(arguments: argparse.Namespace) -> None:
    job = get_table_jobs()[arguments.job]
    if arguments.store and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{arguments.job} keeps nothing, so it takes no --store")
    job_kwargs = {"output_dir": arguments.store} if arguments.store else {}
    result = job(build_session(), arguments.data, **job_kwargs)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _blend(arguments: argparse.Namespace) -> None:
    queries = build_session().read.parquet(arguments.queries)
    score_tables = [(path, float(divisor)) for path, divisor in arguments.table]
    export_scores(
        score_tables, queries, arguments.output, arguments.header, arguments.list_length
    )


def _submit(arguments: argparse.Namespace) -> None:
    try:
        settings = Settings(
            numerator=arguments.numerator,
            pool_size=arguments.pool_size,
            list_length=arguments.list_length,
            divisors=DEFAULT_DIVISORS
            | {signal: float(value) for signal, value in arguments.divisor},
            clean_titles=arguments.clean_titles,
        )
    except ValueError as exc:
        raise SystemExit(str(exc)) from exc
    paths = (arguments.corpus, arguments.queries, arguments.store, arguments.output)
    print(
        f"stages are in {run_stages(build_session(), *paths, arguments.header, settings)}"
    )
