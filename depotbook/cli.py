"""Command-line interface: ``python -m depotbook <query> <data folder> [options]``.

Every public library function that takes a session and a folder and returns a DataFrame is exposed
as a command, with its keyword arguments as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import sys
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from depotbook.rules import Rules
from depotbook.session import build_session, local_session
from depotbook.sources.tables import InputError, Tables
from depotbook.streaming.runner import Pace

Query = Callable[..., DataFrame]

_PACKAGES = (
    "jobs",
    "drive",
    "plans",
    "intake",
    "audits",
    "analytics",
    "matching",
    "streaming",
    "models",
)


def discover_commands() -> dict[str, Query]:
    """Return the library's queries and jobs, keyed by name."""
    commands = {}
    for package in (import_module(f"depotbook.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), _is_command
            ):
                if function.__module__ == module_info.name:
                    commands[name] = function
    return commands


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    query = options.pop("query")
    folder = options.pop("folder")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("depotbook").setLevel(logging.INFO)
    spark = local_session() if options.pop("local") else build_session()
    try:
        if "input" in options:
            folder = Tables(spark, folder, **dict(options.pop("input")))
        result = query(spark, folder, **options)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
    return 0


def read_rules(path: str) -> Rules:
    """Read rules from TOML. TOML has no null, so use ``product_scope = ""`` for all products."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if "house_accounts" in settings:
        settings["house_accounts"] = tuple(settings["house_accounts"])
    if settings.get("product_scope") == "":
        settings["product_scope"] = None
    return Rules(**settings)


# Options for add_argument, keyed by the parameter's type annotation.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "Decimal": {"type": Decimal},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[date]": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "nargs": "+",
    },
    "Sequence[str]": {"nargs": "+"},
    "Rules": {
        "type": read_rules,
        "metavar": "FILE",
        "help": "a TOML file of business rules",
    },
    "Pace": {
        "type": lambda interval: Pace(every=interval),
        "metavar": "INTERVAL",
        "help": "keep watching, and look for files this often, as in '5 minutes'",
    },
}


def _is_command(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    first_params = list(inspect.signature(member).parameters)[:2]
    return_type = inspect.signature(member).return_annotation
    return (
        first_params in (["spark", "source"], ["spark", "drive"])
        and return_type == "DataFrame"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "depotbook", description="Distributor sales reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_commands().items():
        help_text = inspect.getdoc(query).replace("%", "%%")
        command = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        command.set_defaults(query=query)
        command.add_argument("folder", help="the folder that holds the inputs")
        command.add_argument(
            "--save", metavar="NEW_FOLDER", help="write the result as Parquet"
        )
        command.add_argument(
            "--local", action="store_true", help="a small run on this machine"
        )
        _, source_param, *option_params = inspect.signature(query).parameters.values()
        if source_param.name == "source":
            command.add_argument(
                "--input",
                nargs=2,
                action="append",
                default=[],
                metavar=("TABLE", "PATH"),
                help="read one table from elsewhere",
            )
        for param in option_params:
            type_options = _ARGPARSE_OPTIONS_BY_TYPE[
                param.annotation.removesuffix(" | None")
            ]
            defaults = {"default": param.default, "help": "default: %(default)s"}
            command.add_argument(
                f"--{param.name.replace('_', '-')}", **defaults | type_options
            )
    return parser
