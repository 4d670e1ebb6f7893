"""Command-line interface: ``python -m wavepool JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wavepool import streaming
from wavepool.plans import (
    analysis,
    battery,
    codebooks,
    crosswalks,
    dictionary,
    files,
    monthly,
    scale,
)
from wavepool.session import build_session
from wavepool.sources.store import Store
from wavepool.study import Study

DESCRIPTION = "Harmonize survey waves on Spark."

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(module, name)
    for module in (
        scale,
        battery,
        analysis,
        crosswalks,
        codebooks,
        dictionary,
        files,
        monthly,
        streaming,
    )
    for name in module.__all__
}


def run_job(
    spark: SparkSession,
    job: str,
    input_dir: str,
    output_dir: str,
    jobs: Jobs = JOBS,
    **options,
) -> DataFrame:
    """Run a job. If it takes no ``output_dir``, write its result there as a table named after the job."""
    if "output_dir" in inspect.signature(jobs[job]).parameters:
        return jobs[job](spark, input_dir, output_dir, **options)
    return Store(spark, output_dir).write(job, jobs[job](spark, input_dir, **options))


def build_parser(
    jobs: Jobs = JOBS, purpose: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, generated from the job's docstring and signature."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", dest="input_dir", required=True, help="the folder of input tables"
    )
    common_parser.add_argument(
        "--output",
        dest="output_dir",
        required=True,
        help="the folder to store tables in",
    )
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N result rows"
    )
    parser = argparse.ArgumentParser(prog="wavepool", description=purpose)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=docstring
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, Study):
        help_text = "a JSON file with the study settings that differ from the defaults"
        subparser.add_argument(flag, default=argparse.SUPPRESS, help=help_text)
    elif isinstance(default, str):
        subparser.add_argument(flag, default=default, metavar="PATH")
    elif isinstance(default, bool):
        subparser.add_argument(flag, action="store_true")
    elif isinstance(default, int):
        subparser.add_argument(
            flag, type=int, default=default, help=f"default: {default}"
        )
    elif isinstance(default, tuple):
        subparser.add_argument(
            flag, nargs="*", default=default, help=f"default: {' '.join(default)}"
        )


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, purpose: str = DESCRIPTION
) -> None:
    """Run the job named on the command line."""
    options = vars(build_parser(jobs, purpose).parse_args(argv))
    master = options.pop("master")
    n_preview_rows = options.pop("show")
    if "study" in options:
        default_study = (
            inspect.signature(jobs[options["job"]]).parameters["study"].default
        )
        options["study"] = Study.from_json(options["study"], default_study)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = run_job(build_session(master), jobs=jobs, **options)
    if n_preview_rows:
        result.show(n_preview_rows)
