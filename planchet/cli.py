"""Command-line interface: ``python -m planchet JOB DATA_DIR [options]``. Options are derived from job parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence

from planchet import jobs
from planchet.session import build_session
from planchet.streaming.journal import TriggerConfig

_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[int]": {"type": int, "nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="planchet", description="Load, maintain and analyse a coin catalogue."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = re.sub(r":\w+:`~?|`", "", inspect.getdoc(job))
        subparser = subparsers.add_parser(
            name, help=description.split("\n\n")[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        _add_options(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="otherwise print this many rows",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if isinstance(parameter.default, TriggerConfig):
            _add_options(parser, TriggerConfig)
        elif parameter.default is not parameter.empty:
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[
                parameter.annotation.removesuffix(" | None")
            ]
            option = "--" + name.replace("_", "-")
            parser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **type_kwargs,
            )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = getattr(jobs, options.pop("job"))
    master, output_path, num_rows = (
        options.pop(name) for name in ("master", "save", "show")
    )
    if "files_per_batch" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("every")
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("planchet").setLevel(logging.INFO)
    result_df = job(build_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)
