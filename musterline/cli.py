"""Command-line interface: ``python -m musterline <name> --input <export> --output <folder>``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from musterline import catalog
from musterline.errors import JobPreconditionError
from musterline.rules import DEFAULT_RULES, Rules
from musterline.session import build_session
from musterline.sources.tables import Export
from musterline.sources.warehouse import open_warehouse

# argparse settings by type annotation. Parameters of other types are only available from Python.
ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "str": {},
    "str | None": {},
    "Sequence[str]": {"nargs": "+"},
    "date": {"type": date.fromisoformat},
    "TenantChoice": {"nargs": "+", "type": int},
}
RULE_TABLES = ("tenant_statuses", "tenant_groups")
MAX_DISPLAY_ROWS = 20

log = logging.getLogger("musterline")


def _load_rules_file(path: str) -> Rules:
    try:
        return Rules.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, KeyError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(f"{path}: {exc}") from exc


def _get_option_parameters(query: catalog.Query) -> list[inspect.Parameter]:
    """Return the query parameters that are exposed as command-line options."""
    parameters = inspect.signature(query).parameters.values()
    return [
        p
        for p in parameters
        if p.name != "output" and p.annotation in ARGPARSE_KWARGS_BY_TYPE
    ]


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, query: catalog.Query
) -> None:
    description = inspect.getdoc(query).replace("``", "")
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument("--input", required=True, help="the folder of the export")
    if name in catalog.REPORTS:
        subparser.add_argument(
            "--output", help="also read what jobs have written to this folder"
        )
    else:
        output_group = subparser.add_mutually_exclusive_group(required=True)
        output_group.add_argument(
            "--output", help="the folder for written tables and progress"
        )
        output_group.add_argument(
            "--rehearse", action="store_true", help="do the work but keep nothing"
        )
    subparser.add_argument(
        "--rules",
        type=_load_rules_file,
        default=DEFAULT_RULES,
        help="a JSON file of names and mappings",
    )
    for table in RULE_TABLES:
        subparser.add_argument(
            f"--{table.replace('_', '-')}", help="a Parquet table of these rules"
        )
    subparser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    for option in _get_option_parameters(query):
        required = option.default is option.empty
        subparser.add_argument(
            f"--{option.name.replace('_', '-')}",
            required=required,
            default=option.default,
            help=None if required else "default: %(default)s",
            **ARGPARSE_KWARGS_BY_TYPE[option.annotation],
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job, stream and report."""
    parser = argparse.ArgumentParser(
        prog="musterline",
        description="Attendance groups, roll-ups and headcounts on Spark.",
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in catalog.ALL.items():
        _add_command(subparsers, name, query)
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = catalog.ALL[args.name]
    options = {
        option.name: getattr(args, option.name)
        for option in _get_option_parameters(query)
    }
    rule_paths = {name: path for name in RULE_TABLES if (path := getattr(args, name))}
    rule_tables = {name: spark.read.parquet(path) for name, path in rule_paths.items()}
    export = Export(spark, args.input, dataclasses.replace(args.rules, **rule_tables))
    if args.name not in catalog.REPORTS:
        return query(spark, export, output=args.output, **options)
    warehouse = open_warehouse(spark, export, args.output, reads=())
    return query(spark, warehouse.tables_to_read(), **options)


def _show_result(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
    row_count = df.count()
    print(
        f"{row_count} rows"
        + ("; use --save to get them all" if row_count > MAX_DISPLAY_ROWS else "")
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a job precondition fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = _run_command(build_session(), args)
    except JobPreconditionError as exc:
        log.error("%s: %s", args.name, exc)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
    else:
        _show_result(result_df)
    return 0
