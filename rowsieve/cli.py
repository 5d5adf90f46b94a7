"""The command line: run, try, draft or stream a spec, or run a ready-made job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import SparkSession

from rowsieve.errors import RowsieveError
from rowsieve.functions.fields import unknown_name_error
from rowsieve.functions.rules import BUILT_IN_RULES
from rowsieve.functions.time import parse_instant
from rowsieve.jobs.catalog import defaults_of, parse_parameters, ready_made_jobs
from rowsieve.operators.profile import propose_checks
from rowsieve.plans.dataflow import open_dataflow, run_dataflow, run_spec
from rowsieve.plans.dry_run import source_checks, try_sources
from rowsieve.plans.inputs import open_source
from rowsieve.plans.resends import run_without_resends
from rowsieve.plans.settings import RunSettings
from rowsieve.plans.spec import Dataflow, Source, load_spec
from rowsieve.plans.wiring import validate_dataflow, referenced_fields, split_by_source
from rowsieve.session import build_session
from rowsieve.sinks.files import FILE_FORMATS, write_files
from rowsieve.sinks.topics import FolderBroker, KafkaBroker
from rowsieve.stores.deliveries import DeliveryLedger
from rowsieve.streaming.dataflow import stream_dataflow
from rowsieve.streaming.runner import StreamSettings, await_all


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, or print the error and return 1 if a spec or run fails."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rowsieve").setLevel(logging.INFO)
    try:
        return arguments.command(arguments) or 0
    except RowsieveError as error:
        cause = f": {error.__cause__}" if error.__cause__ else ""
        print(f"error: {error}{cause}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    spec_parser = argparse.ArgumentParser(add_help=False)
    spec_parser.add_argument("spec", help="path or URI of the spec document")
    spec_parser.add_argument("--dataflow", help="use only the dataflow of this name")
    spec_parser.add_argument("--input-root", help="folder for relative source paths")
    spec_parser.add_argument("--output-root", help="folder for relative sink paths")
    spec_parser.add_argument(
        "--run-time", type=parse_instant, help="ISO time to stamp with, not now"
    )
    spec_parser.add_argument(
        "--run-id", help="a failed run's id, to resume its outboxes, or a new one"
    )
    spec_parser.add_argument(
        "--rules", metavar="MODULE:NAME", help="a dict of further rules by name"
    )
    spec_parser.add_argument(
        "--skip-unknown", action="store_true", help="skip unknown rules and functions"
    )
    spec_parser.add_argument(
        "--concurrent-sinks",
        type=int,
        default=1,
        help="how many may write at once, in any order",
    )
    spec_parser.add_argument(
        "--confine-output",
        action="store_true",
        help="refuse sinks outside the output root",
    )
    broker_group = spec_parser.add_mutually_exclusive_group()
    broker_group.add_argument(
        "--kafka", metavar="HOST:PORT", help="bootstrap servers for all topics"
    )
    broker_group.add_argument(
        "--topic-folder", help="keep topics in this folder instead of Kafka"
    )

    parser = argparse.ArgumentParser(prog="rowsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _cmd_run, spec_parser)
    run_parser.add_argument("--retries", type=int, default=0, help="if a sink fails")
    run_parser.add_argument(
        "--ledger", help="folder that remembers files, to hold back their resends"
    )
    add_command("check", _cmd_check, spec_parser)
    add_command("preview", _cmd_preview, spec_parser).add_argument(
        "--rows", type=int, default=20
    )
    add_command("propose", _cmd_propose, spec_parser).add_argument(
        "--max-fail-share",
        type=float,
        default=0.05,
        help="of the rows, for any one check",
    )
    stream_parser = add_command("stream", _cmd_stream, spec_parser)
    stream_parser.add_argument(
        "--checkpoint", required=True, help="folder that keeps the progress"
    )
    stream_parser.add_argument(
        "--interval", help='such as "1 minute"; by default stop when caught up'
    )
    add_command("jobs", _cmd_list_jobs)
    job_parser = add_command("job", _cmd_job)
    job_parser.add_argument("name")
    job_parser.add_argument("data_dir", help="folder of the person tables")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, such as first_day=2024-03-15, max_delay=36h or max_reject_share=1/3",
    )
    job_parser.add_argument(
        "--output", help="new folder for the result; by default show its first rows"
    )
    job_parser.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    return parser


def _init_run(
    arguments: argparse.Namespace,
) -> tuple[SparkSession, list[Dataflow], RunSettings]:
    rules = dict(BUILT_IN_RULES)
    if arguments.rules:
        rules |= pkgutil.resolve_name(arguments.rules)
    broker = None
    if arguments.kafka:
        broker = KafkaBroker(arguments.kafka)
    elif arguments.topic_folder:
        broker = FolderBroker(arguments.topic_folder)
    settings = RunSettings(
        input_root=arguments.input_root,
        output_root=arguments.output_root,
        broker=broker,
        run_time=arguments.run_time,
        run_id=arguments.run_id,
        rules=rules,
        skip_unknown=arguments.skip_unknown,
        concurrent_sinks=arguments.concurrent_sinks,
        confine_output=arguments.confine_output,
    )
    spark = build_session()
    flows = load_spec(spark, arguments.spec)
    selected_flows = [flow for flow in flows if arguments.dataflow in (None, flow.name)]
    if arguments.dataflow and not selected_flows:
        raise unknown_name_error(
            "dataflow", arguments.dataflow, (flow.name for flow in flows)
        )
    return spark, selected_flows, settings


def _print_json(record: dict) -> None:
    print(json.dumps(record, ensure_ascii=False), flush=True)


def _cmd_run(arguments: argparse.Namespace) -> None:
    """run a spec and print what each destination received"""
    spark, flows, settings = _init_run(arguments)
    runner = run_dataflow
    if arguments.ledger:
        runner = partial(
            run_without_resends, ledger=DeliveryLedger(spark, arguments.ledger)
        )
    run_spec(
        spark,
        flows,
        settings,
        arguments.retries,
        lambda d: _print_json(d._asdict()),
        runner,
    )


def _cmd_check(arguments: argparse.Namespace) -> int:
    """count the failures of each check on the sources, writing nothing"""
    spark, flows, settings = _init_run(arguments)
    has_errors = False
    for flow in flows:
        validate_dataflow(flow)
        with ExitStack() as stack:

            def read_source(source: Source):
                path = settings.source_path(source)
                fields = referenced_fields(flow)
                return stack.enter_context(open_source(spark, source, path, fields))[
                    source.name
                ]

            planned_checks = list(source_checks(flow))
            results = try_sources(planned_checks, read_source, settings.rules)
        for planned_check, result in zip(planned_checks, results):
            location = {"dataflow": flow.name, "step": planned_check.step}
            _print_json(location | planned_check.check._asdict() | result._asdict())
            has_errors |= result.status != "ok"
    return int(has_errors)


def _cmd_preview(arguments: argparse.Namespace) -> None:
    """show the first rows and the size of what each sink would receive"""
    spark, flows, settings = _init_run(arguments)
    for flow in flows:
        with open_dataflow(spark, flow, settings) as datasets:
            for name in dict.fromkeys(sink.input for sink in flow.sinks):
                print(f"{flow.name}.{name}: {datasets[name].count()} rows")
                datasets[name].show(arguments.rows, truncate=False)


def _cmd_propose(arguments: argparse.Namespace) -> None:
    """print for each source the checks that nearly all its rows pass, as a step's params"""
    spark, flows, settings = _init_run(arguments)
    for source in (source for flow in flows for source in flow.sources):
        with open_source(spark, source, settings.source_path(source)) as datasets:
            proposals = propose_checks(
                datasets[source.name], arguments.max_fail_share
            ).collect()
        validations = [
            {"field": p.field, "validations": [p.rule]} for p in proposals if p.rule
        ]
        _print_json({"input": source.name, "validations": validations})


def _cmd_stream(arguments: argparse.Namespace) -> None:
    """run a spec on the files that are new in its sources' folders"""
    spark, flows, settings = _init_run(arguments)
    stream_settings = StreamSettings(arguments.checkpoint, arguments.interval)
    subflows = [subflow for flow in flows for subflow in split_by_source(flow)]
    await_all(
        [
            stream_dataflow(spark, subflow, settings, stream_settings)
            for subflow in subflows
        ]
    )


def _cmd_list_jobs(arguments: argparse.Namespace) -> None:
    """list the ready-made jobs and their parameters"""
    for name, job in ready_made_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        if parameters := defaults_of(job):
            print(f"{'':32}Parameters: {', '.join(parameters)}")


def _cmd_job(arguments: argparse.Namespace) -> None:
    """run a ready-made job on a folder of person tables"""
    available_jobs = ready_made_jobs()
    if arguments.name not in available_jobs:
        raise unknown_name_error("job", arguments.name, available_jobs)
    job = available_jobs[arguments.name]
    parameters = parse_parameters(job, arguments.set)
    result_df = job(build_session(), arguments.data_dir, **parameters)
    if arguments.output:
        (n_rows,) = write_files(result_df, [arguments.output], arguments.format)
        _print_json(
            {"job": arguments.name, "destination": arguments.output, "n_rows": n_rows}
        )
    else:
        result_df.show(truncate=60)
