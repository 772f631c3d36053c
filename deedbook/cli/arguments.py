"""Command-line argument groups, each defined next to the function that consumes it."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators.cleaning import Region
from deedbook.operators.parsing import build_region_prefilter
from deedbook.plans.loading.external import DocumentCollections
from deedbook.plans.loading.rules import (
    AddressSource,
    LoadRules,
    LookupScope,
    NumberingStart,
)
from deedbook.sources.lines import read_lines
from deedbook.sources.store import PropertyStore
from deedbook.sources.tables import ExternalTable

ArgumentAdder = Callable[[ArgumentParser], object]

COLLECTIONS = ("properties", "transactions", "counters", "quarantine")


def summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def argument(name: str, **kwargs) -> ArgumentAdder:
    return lambda parser: parser.add_argument(name, **kwargs)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_key_value_options(
    parser: ArgumentParser, flag: str, text: str, required: bool = False
) -> None:
    append_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    parser.add_argument(
        flag, metavar="NAME=VALUE", help=text, required=required, **append_kwargs
    )


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def input_group(parser: ArgumentParser) -> None:
    parser.add_argument("input", nargs="+", help="files, folders or globs")
    parser.add_argument(
        "--input-format", default="text", help="text, or that of a line table"
    )
    parser.add_argument(
        "--monthly", action="store_true", help="each path names its month and year"
    )
    parser.add_argument("--month", type=month, help="the yyyy-MM of all the input")


def read_lines_from_args(
    spark: SparkSession,
    args: Namespace,
    monthly: bool = False,
    region: Region = Region(),
) -> DataFrame:
    monthly = monthly or args.monthly
    return read_lines(
        spark,
        args.input,
        args.input_format,
        monthly,
        args.month,
        build_region_prefilter(region),
    )


def store_group(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="root folder of the store")
    parser.add_argument(
        "--format", default="parquet", help="file format of what is written"
    )
    _add_key_value_options(parser, "--option", "an option of that format")


def build_store(spark: SparkSession, args: Namespace) -> PropertyStore:
    return PropertyStore(spark, args.store, args.format, dict(args.option))


def rule_group(parser: ArgumentParser) -> None:
    defaults = LoadRules()
    parser.add_argument("--county", help="keep only this county")
    parser.add_argument("--district", help="keep only this district")
    for flag, default in (
        ("--lookup", defaults.lookup),
        ("--number-after", defaults.number_after),
        ("--address-from", defaults.address_from),
    ):
        enum_cls = type(default)
        choices = [choice.value for choice in enum_cls]
        parser.add_argument(
            flag, choices=choices, default=default.value, help=summary(enum_cls)
        )
    parser.add_argument(
        "--min-outcode-length",
        type=int,
        default=defaults.min_outcode_length,
        help="0 gives an ID even to a property without a postcode",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on unreadable lines"
    )


def build_load_rules(args: Namespace) -> LoadRules:
    return LoadRules(
        Region(args.county, args.district),
        LookupScope(args.lookup),
        NumberingStart(args.number_after),
        AddressSource(args.address_from),
        args.min_outcode_length,
        args.strict,
    )


def collection_arguments(
    required: Sequence[str] = (), optional: Sequence[str] = ()
) -> ArgumentAdder:
    def add_arguments(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--connector", default="json", help="the Spark data source to use"
        )
        for name in (*required, *optional):
            help_text = f"a connector option for the {name}"
            _add_key_value_options(parser, f"--{name}", help_text, name in required)

    return add_arguments


def build_collection(args: Namespace, name: str) -> ExternalTable | None:
    options = getattr(args, name, None)
    return ExternalTable(args.connector, dict(options)) if options else None


def build_collections(args: Namespace) -> DocumentCollections:
    return DocumentCollections(*(build_collection(args, name) for name in COLLECTIONS))
