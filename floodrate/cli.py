"""Command-line interface for running jobs and queries from a shell or a scheduler."""

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from floodrate.plans.changes import jobs as changes
from floodrate.plans.landing import jobs as landing
from floodrate.plans.models import jobs as models
from floodrate.plans.pages import jobs as pages
from floodrate.plans.rates import jobs as rates
from floodrate.plans.records import jobs as records
from floodrate.plans.report import jobs as report
from floodrate.plans.updates import jobs as updates
from floodrate.session import build_session
from floodrate.sources.paths import join_path
from floodrate.sources.sinks import write_parquet
from floodrate.sources.tables import read_policies
from floodrate.streaming import jobs as streaming
from floodrate.streaming.arrivals import FileStreamSource

_PLAN_PACKAGES = (
    "rates",
    "changes",
    "report",
    "records",
    "updates",
    "pages",
    "landing",
    "models",
    "steps",
)
QUERY_MODULES = [
    *(f"floodrate.plans.{package}.queries" for package in _PLAN_PACKAGES),
    "floodrate.streaming.queries",
]

# Maps each command to its job. The job's parameters become CLI arguments and its docstring becomes the help text.
COMMANDS = {
    "tract-summary": rates.publish_tract_summary,
    "change-histograms": changes.publish_national_histograms,
    "draw-histograms": changes.draw_histograms,
    "redrawn-pairs": changes.publish_redrawn_pairs,
    "report": report.publish_report,
    "partition": records.partition_policies,
    "export-csv": records.export_policies,
    "quarantine": records.quarantine_policies,
    "merge-updates": updates.merge_updates,
    "version-history": updates.publish_version_history,
    "refresh-summary": updates.refresh_summary,
    "restate-study": updates.restate_study,
    "convert-html": pages.convert_folder,
    "dictionaries": pages.publish_field_definitions,
    "check-pages": pages.check_pages,
    "combine-pages": pages.combine_by_layout,
    "audit": landing.audit_folder,
    "sync": landing.sync_folder,
    "refresh-downloads": landing.refresh_folder,
    "ingest": landing.summarize_folder,
    "model-costs": models.model_costs,
    "model-lapses": models.model_lapses,
    "impute-rates": models.impute_rates,
    "segment-tracts": models.segment_tracts,
    "follow-summary": streaming.start_tract_summary_stream,
    "follow-changes": streaming.start_cost_changes_stream,
    "follow-releases": streaming.start_release_counts_stream,
    "follow-updates": streaming.start_policy_updates_stream,
    "follow-files": streaming.start_file_verification_stream,
    "follow-pages": streaming.follow_pages,
}

# Maps each DataFrame parameter to the reader that loads it from the path given on the command line.
_READERS = {
    "policies": read_policies,
    "pages": pages.read_pages,
    "page_folder": pages.read_page_folder,
    "manifests": landing.read_manifest_folder,
}

# argparse settings for job parameters that have a default value.
_OPTIONS = {
    "algorithm": {
        "help": "digest algorithm of the file account, by its name in hashlib"
    },
    "batches": {"type": int, "help": "number of batches to apply the updates in"},
    "bins": {"type": int, "help": "number of bins per histogram"},
    "clusters": {"type": int, "help": "number of segments"},
    "infer_types": {
        "action": argparse.BooleanOptionalAction,
        "help": "give columns a type, or keep them as text",
    },
    "labels": {"nargs": "*", "help": "column labels to remove from the start of cells"},
    "output_dir": {"help": "default: the input folder"},
    "state": {"help": "state code"},
    "states": {"nargs": "+", "help": "state codes; default: all"},
    "strict": {"action": "store_true", "help": "fail on a checksum mismatch"},
    "years": {"nargs": "+", "type": int, "help": "later policy years"},
}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``query(spark, data_dir)`` functions in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(importlib.import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str, output_dir: str) -> None:
    """Run a query over a data folder and write its result as Parquet under the query's name."""
    query = all_queries().get(name)
    if query is None:
        raise ValueError(
            f"No query is called {name}; the command 'list' shows them all"
        )
    write_parquet(query(spark, data_dir), join_path(output_dir, name))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On missing or invalid input, print a one-line error and return exit code 1."""
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    if job is None:
        for name, query in all_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0
    try:
        return _run_job(build_session(), job, args)
    except (FileNotFoundError, ValueError) as error:
        print(f"floodrate: {error}", file=sys.stderr)
        return 1


def _run_job(spark: SparkSession, job: Callable, args: dict) -> int:
    inputs = {
        name: reader(spark, args[name])
        for name, reader in _READERS.items()
        if name in args
    }
    if "arrivals" in args:
        inputs["arrivals"] = FileStreamSource(
            args["arrivals"], interval=args.pop("interval")
        )
    if "spark" in inspect.signature(job).parameters:
        inputs["spark"] = spark
    result = job(**(args | inputs))
    if isinstance(result, streaming.RunningJob):
        result.query.awaitTermination()
    return result if isinstance(result, int) else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="floodrate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in (COMMANDS | {"query": run_query}).items():
        _add_job_arguments(
            subparsers.add_parser(
                name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
            ),
            job,
        )
    subparsers.add_parser(
        "list", help="List the queries and what each is for."
    ).set_defaults(job=None)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not parameter.empty:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                **_OPTIONS[name],
            )
        elif name != "spark":
            parser.add_argument(name)
        if name == "arrivals":
            parser.add_argument(
                "--interval",
                help="keep running with a batch this often, such as '10 minutes'",
            )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
