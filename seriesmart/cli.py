"""Command-line interface: ``python -m seriesmart <job> DATA_DIR [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seriesmart.defaults import SPAN_MONTHS
from seriesmart.jobs import JOBS
from seriesmart.operators.profile import (
    head_sample,
    profile_raw,
    profile_series_spellings,
)
from seriesmart.plans.audits import ARRIVAL_ORDER
from seriesmart.plans.build import build_star_schema, register_star_schema
from seriesmart.plans.inputs import read_attributes, read_events
from seriesmart.presets import write_starter_tables
from seriesmart.session import create_session
from seriesmart.sources.api import fetch_payloads
from seriesmart.sources.csv_layer import read_raw_csv
from seriesmart.sources.tables import read_table, table_path


def fetch(
    spark: SparkSession, data_dir: str, url_template: str, connections: int = 8
) -> None:
    """Fetch each catalogue code via the URL's {code} placeholder and append to api_payloads."""
    catalogue = read_table(spark, data_dir, "series_catalogue")
    responses = fetch_payloads(catalogue, url_template, connections)
    responses.write.parquet(table_path(data_dir, "api_payloads"), mode="append")


def inspect_raw(spark: SparkSession, raw_csv: str) -> None:
    """Print the profile, the series names and the first rows of a raw CSV layer."""
    raw = read_raw_csv(spark, raw_csv)
    profile_raw(raw).show(vertical=True, truncate=False)
    profile_series_spellings(raw).orderBy("series").show(truncate=False)
    head_sample(raw, ARRIVAL_ORDER).show(truncate=False)


def build(
    spark: SparkSession,
    data_dir: str,
    raw_csv: str,
    output_root: str,
    rows_per_series: int = SPAN_MONTHS,
) -> None:
    """Build, export and validate the star schema from a raw CSV layer."""
    attributes = read_attributes(spark, data_dir)
    events = read_events(spark, data_dir)
    build_star_schema(raw_csv, attributes, events, output_root, rows_per_series)


def query(spark: SparkSession, output_root: str, sql: str) -> DataFrame:
    """Register the mart's five stored tables by name and run a Spark SQL query against them."""
    register_star_schema(spark, output_root)
    return spark.sql(sql)


COMMANDS = {
    "init": write_starter_tables,
    "fetch": fetch,
    "inspect": inspect_raw,
    "build": build,
    "query": query,
}


def main(
    argv: Sequence[str] | None = None, commands: dict[str, Callable] | None = None
) -> None:
    """Run a command or job. Preview any result, or write it in full with ``--save``."""
    options = vars(_build_parser(commands or COMMANDS | JOBS).parse_args(argv))
    handler = options.pop("function")
    save_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("seriesmart").setLevel(logging.INFO)
    result = handler(create_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    elif result is not None:
        result.show(truncate=40)


def _build_parser(handlers: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "seriesmart", description="Monthly trade series on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, handler in handlers.items():
        description = inspect.getdoc(handler).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=handler)
        _add_parameters(subparser, handler)
        if inspect.signature(handler).return_annotation is DataFrame:
            subparser.add_argument(
                "--save", help="write the result to this new Parquet folder"
            )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, handler: Callable) -> None:
    """Add the handler's required parameters as positional arguments and the rest as options."""
    _, *parameters = inspect.signature(handler).parameters.values()
    for parameter in parameters:
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        converter = date.fromisoformat if param_type is date else param_type
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=converter)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            help_text = None if default is None else f"default: {default}"
            parser.add_argument(flag, type=converter, default=default, help=help_text)
