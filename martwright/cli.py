"""Command-line interface for listing jobs, running a job, and inspecting a warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.catalog import JOB_MODULES, all_jobs, discover_jobs
from martwright.session import build_session
from martwright.sources.scratch import scratch_scope
from martwright.sources.store import open_layers, register_warehouse


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = JOB_MODULES
) -> None:
    """Run one command using the jobs in ``modules``. ``argv`` defaults to the process arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs(modules)
    elif args.command == "run":
        _run_job(args, parser, modules)
    elif args.command == "sql":
        spark = _create_session(args)
        register_warehouse(spark, args.target)
        _output_result(spark.sql(args.statement), args)
    else:
        for layer in open_layers(_create_session(args), args.target).values():
            for folder in layer.superseded():
                print(folder)


def _build_parser() -> argparse.ArgumentParser:
    kv_options = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    session_parser.add_argument(
        "--conf", help="a Spark setting, which overrides the library's", **kv_options
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    common_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    common_parser.add_argument(
        "--rows", type=int, default=40, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        prog="martwright", description="Marketplace analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "source", help="a delivery, a warehouse or one of its layers"
    )
    run_parser.add_argument(
        "--target", help="the warehouse, for jobs that store tables"
    )
    run_parser.add_argument(
        "--option",
        help="a keyword argument of the job, as in fanout=false",
        **kv_options,
    )
    run_parser.add_argument(
        "--file", help="a table's CSV path, as in orders=/in/sales.csv", **kv_options
    )
    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="query a warehouse"
    )
    sql_parser.add_argument("target", help="the warehouse")
    sql_parser.add_argument(
        "statement", help="Spark SQL over tables named <layer>.<table>"
    )
    superseded_parser = subparsers.add_parser(
        "superseded", parents=[session_parser], help="list folders no table uses"
    )
    superseded_parser.add_argument("target", help="the warehouse")
    return parser


def _list_jobs(modules: Sequence[str]) -> None:
    lines = []
    for module in modules:
        lines.append(module)
        for name, job in discover_jobs(module).items():
            lines.append(f"  {name:<30}{inspect.getdoc(job).splitlines()[0]}")
    print("\n".join(lines))


def _run_job(
    args: argparse.Namespace, parser: argparse.ArgumentParser, modules: Sequence[str]
) -> None:
    job = all_jobs(modules).get(args.job)
    if job is None:
        parser.error(f"there is no job named {args.job}; see 'martwright list'")
    signature = inspect.signature(job)
    string_params = [
        name
        for name, param in signature.parameters.items()
        if isinstance(param.default, str)
    ]
    options = {
        name: value if name in string_params else _parse_option_value(value)
        for name, value in args.option
    }
    if args.target:
        options["target"] = args.target
    if args.file:
        options["files"] = dict(args.file)
    try:
        signature.bind(None, args.source, **options)
    except TypeError as exc:
        parser.error(f"{args.job} {exc}")
    with scratch_scope():
        _output_result(job(_create_session(args), args.source, **options), args)


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _parse_option_value(value: str) -> object:
    """Parse the value as JSON, such as a number or boolean, falling back to the original string."""
    try:
        return json.loads(value.lower())
    except json.JSONDecodeError:
        return value
