"""CLI entry point: `python -m camtally <command> ...`. See `camtally.commands` for the commands."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from camtally.commands import ranking, reports, streams, tables
from camtally.queries.catalog import get_public_functions
from camtally.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run a command, passing a SparkSession if it takes `spark`."""
    parser = argparse.ArgumentParser(
        prog="camtally", description="Jobs over camera detections."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in get_public_functions(
        ranking, streams, tables, reports
    ).items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(name), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(run=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.name != "spark":
                subparser.add_argument(
                    f"--{_to_kebab_case(parameter.name)}",
                    **_argument_options(parameter),
                )

    kwargs = vars(parser.parse_args(argv))
    command = kwargs.pop("run")
    if "spark" in inspect.signature(command).parameters:
        kwargs["spark"] = create_session()
    command(**kwargs)


def _argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Build `add_argument` options from a parameter's type annotation and default value."""
    arg_type = parameter.annotation
    if arg_type is bool:
        return {"action": "store_true"}
    is_required = parameter.default is parameter.empty
    options = {"required": True} if is_required else {"default": parameter.default}
    if get_origin(arg_type) is UnionType:
        arg_type = get_args(arg_type)[0]
    if get_origin(arg_type) is Literal:
        return {**options, "choices": get_args(arg_type)}
    if get_origin(arg_type) is list:
        options["nargs"], arg_type = "+", get_args(arg_type)[0]
    return {
        **options,
        "type": {date: date.fromisoformat, datetime: _parse_timestamp}.get(
            arg_type, arg_type
        ),
    }


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
