"""Command-line interface to audit a data delivery, build and validate dataset versions, and run batch jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from stayframe.config import BuildConfig, load_config
from stayframe.jobs import JOBS
from stayframe.plans.dataset import Version, build_versions, resolve_settings
from stayframe.plans.study import Settings, Study
from stayframe.session import build_session
from stayframe.sources.audit import audit_delivery
from stayframe.sources.event_store import EventStore
from stayframe.sources.extracts import CsvExtracts, Extracts, open_extracts
from stayframe.sources.schemas import MissingColumnError
from stayframe.sources.version_audit import audit_versions


def _open_extracts(options: argparse.Namespace) -> Extracts:
    spark = build_session(options.master)
    if options.event_store is None:
        return open_extracts(spark, options.data_root, options.time_format)
    return EventStore(spark, options.event_store).load(
        CsvExtracts(spark, options.data_root, options.time_format)
    )


def _load_build_config(options: argparse.Namespace) -> BuildConfig:
    labels = options.preprocessing_version, options.filtered_version
    if options.config_root is None:
        return BuildConfig(*map(Version, labels), Settings())
    return load_config(options.config_root, *labels)


def audit(options: argparse.Namespace) -> int:
    """Read every CSV extract in full, and exit with status 1 if any is missing or corrupt."""
    findings = audit_delivery(
        build_session(options.master), options.data_root
    ).collect()
    for finding in findings:
        print(json.dumps(finding.asDict()))
    return int(any(finding.status != "ok" for finding in findings))


def build(options: argparse.Namespace) -> int:
    """Build the dataset, write both stages, and print the summary."""
    config = _load_build_config(options)
    extracts = _open_extracts(options)
    result = build_versions(
        extracts.spark,
        extracts,
        options.output_root,
        config.preprocessing,
        config.filtered,
        settings=config.settings,
    )
    print(json.dumps(result.summary.first().asDict(), indent=2))
    return 0


def run(options: argparse.Namespace) -> int:
    """Run jobs on a shared study, and write each result as Parquet to a new directory <output-root>/<job>."""
    with Study(
        _open_extracts(options), resolve_settings(*_load_build_config(options))
    ).releasing() as study:
        for name in options.jobs:
            result = JOBS[name](
                study.spark, study, **_build_job_arguments(name, options)
            )
            result.write.parquet(f"{options.output_root}/{name}")
    return 0


def _build_job_arguments(job_name: str, options: argparse.Namespace) -> dict[str, str]:
    """Return the keyword arguments that a job's signature accepts.

    Jobs that take version labels write to the same location as `build`. Others use <output-root>/stored/<job>.
    """
    job_params = inspect.signature(JOBS[job_name]).parameters
    job_dir = f"{options.output_root}/stored/{job_name}"
    available_args = {
        "preprocessing_version": options.preprocessing_version,
        "filtered_version": options.filtered_version,
        "output_root": (
            options.output_root if "filtered_version" in job_params else job_dir
        ),
        "output": job_dir,
    }
    return {
        parameter: value
        for parameter, value in available_args.items()
        if parameter in job_params
    }


def versions(options: argparse.Namespace) -> int:
    """Validate every published version against its summary, and exit with status 1 if any check fails."""
    findings = audit_versions(
        build_session(options.master), options.output_root
    ).collect()
    for finding in findings:
        print(json.dumps(finding.asDict()))
    return int(any(finding.problems for finding in findings))


def jobs(options: argparse.Namespace) -> int:
    """List the jobs available to `run`."""
    print(
        "\n".join(
            f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        )
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    session_args = argparse.ArgumentParser(add_help=False)
    session_args.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    input_args = argparse.ArgumentParser(add_help=False, parents=[session_args])
    input_args.add_argument(
        "--data-root",
        required=True,
        help="the folder of CSV extracts or Parquet tables",
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument("--output-root", required=True)

    study_args = argparse.ArgumentParser(
        add_help=False, parents=[input_args, output_args]
    )
    study_args.add_argument("--preprocessing-version", default="v1")
    study_args.add_argument("--filtered-version", default="v1")
    study_args.add_argument(
        "--config-root", help="a local folder with <stage>/<version>.yaml"
    )
    study_args.add_argument(
        "--time-format",
        help="the Spark pattern of times in text, if not yyyy-MM-dd HH:mm:ss",
    )
    study_args.add_argument(
        "--event-store",
        help="where to keep the CSV events as Parquet, so that they are parsed once",
    )

    parser = argparse.ArgumentParser(prog="stayframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    actions = {
        audit: [input_args],
        build: [study_args],
        run: [study_args],
        versions: [session_args, output_args],
        jobs: [],
    }
    for action, parents in actions.items():
        subparsers.add_parser(
            action.__name__, help=action.__doc__, parents=parents
        ).set_defaults(action=action)
    subparsers.choices["run"].add_argument(
        "jobs", nargs="+", choices=list(JOBS), metavar="job"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stayframe").setLevel(logging.INFO)
    try:
        return options.action(options)
    except (FileNotFoundError, MissingColumnError) as error:
        print(f"stayframe: {error}", file=sys.stderr)
        return 1
