"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Iterator, Sequence
from inspect import Parameter
from typing import Any, Literal, get_args, get_origin

from basketwood.jobs import (
    csv_training,
    encoding,
    filling,
    loading,
    mining,
    scoring,
    streams,
    training,
)
from basketwood.plans import catalog
from basketwood.session import build_session
from basketwood.storage.runs import Run

JOBS = (
    mining.mine_rules,
    mining.mine_itemsets,
    mining.derive_rules,
    mining.merge_monthly_loads,
    mining.backtest_rules,
    loading.load_csv,
    loading.load_numeric,
    loading.load_sparse,
    loading.export_sparse,
    loading.split_table,
    encoding.list_categories,
    encoding.encode_csv,
    encoding.encode_table,
    encoding.merge_dictionary,
    csv_training.train_csv,
    csv_training.publish_csv,
    csv_training.train_per_file,
    training.train_numeric,
    training.train_sparse,
    training.train_table,
    training.train_vectors,
    training.train_model,
    training.choose_depth,
    training.explain_model,
    filling.fill_missing,
    scoring.score_csv,
    scoring.score_requests,
    scoring.score_table,
    scoring.score_numbers,
    scoring.prune_model,
    streams.stream_rules,
    streams.stream_item_counts,
    streams.stream_windows,
    streams.stream_records,
    streams.stream_categories,
    streams.stream_predictions,
    streams.stream_retraining,
    catalog.run_query,
)


def _iter_job_parameters(func: Callable) -> Iterator[Parameter]:
    """Yield a job's parameters, flattening dataclass parameters into their fields."""
    for parameter in inspect.signature(func).parameters.values():
        if dataclasses.is_dataclass(parameter.annotation):
            yield from _iter_job_parameters(parameter.annotation)
        elif parameter.name != "spark":
            yield parameter


def _build_job_kwargs(func: Callable, options: dict[str, Any]) -> dict[str, Any]:
    """Build a job's keyword arguments from the parsed options, reconstructing any dataclasses."""
    kwargs = {}
    for name, parameter in inspect.signature(func).parameters.items():
        annotation = parameter.annotation
        if dataclasses.is_dataclass(annotation):
            kwargs[name] = annotation(**_build_job_kwargs(annotation, options))
        elif name != "spark":
            kwargs[name] = (
                tuple(options[name])
                if get_origin(annotation) is tuple
                else options[name]
            )
    return kwargs


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is tuple:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    return {"type": (get_args(annotation) or [annotation])[0]}


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="basketwood")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    if catalog.run_query in jobs:
        list_parser = subparsers.add_parser(
            "list-queries", help="Describe the named queries."
        )
        list_parser.set_defaults(job=None)
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        job_parser.set_defaults(job=job)
        # Deduplicate by name, so that a repeated setting such as the seed maps to one option.
        for name, param in {
            param.name: param for param in _iter_job_parameters(job)
        }.items():
            required = param.default is Parameter.empty
            job_parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=param.default,
                help=None if required else "default: %(default)r",
                **_get_argparse_kwargs(param.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run the selected job. For a batch job, print its run folder and report as JSON."""
    args = build_parser(jobs).parse_args(argv)
    if args.job is None:
        print(catalog.describe_queries())
        return
    job_kwargs = _build_job_kwargs(args.job, vars(args))
    spark_conf = dict(entry.split("=", 1) for entry in args.conf)
    run = args.job(
        build_session(args.job.__name__, args.master, spark_conf), **job_kwargs
    )
    if isinstance(run, Run):
        print(json.dumps({"folder": run.folder, **run.report}))
