"""Command-line interface: ``python -m wardlens JOB FOLDER [options]``.

CLI options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from wardlens import jobs
from wardlens.operators.visits import VisitRule
from wardlens.session import create_session
from wardlens.sources.delimited import text_writer


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then print its first rows or save the full result."""
    args = vars(_build_parser().parse_args(argv))
    job = getattr(jobs, args["job"])
    options = {
        name: _build_visit_rule(args) if name == "rule" else args[name]
        for name in _get_job_options(job)
    }
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(create_session(), args["folder"], **options)
    if args["save"] is None:
        result_df.show(args["show"], truncate=False)
    elif args["format"] == "csv":
        text_writer(result_df).save(args["save"])
    else:
        result_df.write.parquet(args["save"])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Presence and visit analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("folder", help="the folder that holds the input tables")
        subparser.add_argument(
            "--show", type=int, default=50, help="how many rows to print"
        )
        subparser.add_argument(
            "--save", help="a new folder to save the result in instead"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv"], default="parquet"
        )
        flags = _get_job_options(job)
        if "rule" in flags:
            flags |= dataclasses.asdict(flags.pop("rule"))
        for flag, default in flags.items():
            _add_flag(subparser, flag, default)
    return parser


def _get_job_options(job: Callable[..., Any]) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _add_flag(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    flag = "--" + name.replace("_", "-")
    if default is inspect.Parameter.empty or default is None:
        parser.add_argument(flag, required=default is not None)
        return
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "+", "type": type(default[0])}
    else:
        kwargs = {"type": type(default)}
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def _build_visit_rule(args: dict[str, Any]) -> VisitRule:
    return VisitRule(
        **{field.name: args[field.name] for field in dataclasses.fields(VisitRule)}
    )
