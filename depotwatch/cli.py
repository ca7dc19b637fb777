"""Command-line interface: ``python -m depotwatch list`` and ``python -m depotwatch run JOB``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from depotwatch.config import apply_overrides
from depotwatch.plans.catalog import JOBS
from depotwatch.session import build_session
from depotwatch.sources.broker import KafkaTopics

INTERRUPTED = 130


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Job failures propagate after the job's streams have stopped."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(format_job_list())
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("depotwatch").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        run(spark, args)
    except argparse.ArgumentError as exc:
        parser.error(str(exc))
    except KeyboardInterrupt:
        return INTERRUPTED
    finally:
        spark.stop()
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the ``list`` and ``run`` subcommands."""
    parser = argparse.ArgumentParser(
        prog="depotwatch", description="Warehouse climate monitoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and its purpose")
    add_arg = subparsers.add_parser("run", help="run one job").add_argument
    add_arg(
        "job", choices=JOBS, metavar="JOB", help="one of the names that 'list' shows"
    )
    add_arg("--data", metavar="FOLDER", help="the folder of input tables")
    add_arg(
        "--out",
        metavar="FOLDER",
        help="where tables and checkpoints go; use the same one to resume",
    )
    add_arg(
        "--brokers",
        metavar="HOST:PORT,...",
        type=lambda text: text.split(","),
        help="use topics on Kafka",
    )
    add_arg(
        "--start",
        default="latest",
        help="where a stream without a checkpoint begins on Kafka (default: latest)",
    )
    add_arg(
        "--live",
        action="store_true",
        help="keep running on wall-clock triggers until interrupted",
    )
    add_arg(
        "--echo", action="store_true", help="also print the start of every report batch"
    )
    add_arg(
        "--settings",
        metavar="FILE",
        type=Path,
        help="a TOML file of topics, limits, labels and tolerances",
    )
    add_arg(
        "--set",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="a parameter of the job, as in TOML",
    )
    add_arg(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="how many rows of the result to print (default: 20)",
    )
    add_arg("--master", help="the Spark master, unless spark-submit chooses it")
    return parser


def format_job_list() -> str:
    """Format one line per job with its name and the first line of its docstring."""
    width = max(map(len, JOBS))
    return "\n".join(
        f"{name:<{width}}  {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job. If it does not manage its own output tables, write its result to ``--out``."""
    job = JOBS[args.job]
    job_kwargs = build_job_kwargs(spark, job, args)
    result_df = job(spark, **job_kwargs)
    if args.out and "out_dir" not in job_kwargs:
        result_df.write.parquet(args.out)
        result_df = spark.read.parquet(args.out)
    if args.show:
        result_df.show(args.show, truncate=False)


def build_job_kwargs(
    spark: SparkSession, job: Callable[..., DataFrame], args: argparse.Namespace
) -> dict[str, Any]:
    """Map CLI options to keyword arguments for ``job``. Raise ``ArgumentError`` for options it does not support."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    broker = KafkaTopics(spark, args.brokers, args.start) if args.brokers else None
    kwargs_by_flag = {
        "--data": {"source": args.data, "data_dir": args.data},
        "--brokers": {"source": broker, "topics": broker, "outlet": broker},
        "--live": {"live": args.live},
        "--echo": {"echo": _echo if args.echo else None},
    }
    kwargs = {"out_dir": args.out} if "out_dir" in defaults else {}
    for flag, flag_kwargs in kwargs_by_flag.items():
        if any(flag_kwargs.values()):
            if not flag_kwargs.keys() & defaults.keys():
                raise argparse.ArgumentError(
                    None, f"{job.__name__} does not take {flag}"
                )
            kwargs |= {
                name: value for name, value in flag_kwargs.items() if name in defaults
            }
    if any(
        defaults.get(name) is inspect.Parameter.empty and name not in kwargs
        for name in kwargs_by_flag["--data"]
    ):
        raise argparse.ArgumentError(None, f"{job.__name__} needs --data")
    try:
        overrides = tomllib.loads("\n".join(args.set))
        if unknown_params := overrides.keys() - defaults.keys():
            raise ValueError(f"{job.__name__} has no parameter {min(unknown_params)}")
        if args.settings:
            file_overrides = tomllib.loads(args.settings.read_text(encoding="utf-8"))
            kwargs["settings"] = defaults["settings"] = apply_overrides(
                defaults["settings"], file_overrides
            )
        return kwargs | {
            name: apply_overrides(defaults[name], override)
            for name, override in overrides.items()
        }
    except ValueError as exc:
        raise argparse.ArgumentError(None, str(exc)) from exc


def _echo(block: str) -> None:
    # The three reports run on separate threads, so use one write per block to avoid interleaved output.
    sys.stdout.write(block + "\n")
    sys.stdout.flush()
