"""CLI, run as ``python -m panelcast`` or through ``spark-submit`` with ``panelcast/__main__.py``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from panelcast.forecasting import FittedForecaster, Forecaster
from panelcast.plans import (
    backtests,
    cleaning,
    features,
    feeds,
    forecasts,
    inputs,
    maintenance,
    profiling,
    training,
    tuning,
)
from panelcast.roles import Roles
from panelcast.session import build_session
from panelcast.sources.table import Table
from panelcast.streaming import jobs as streams

_JOB_MODULES = (
    forecasts,
    feeds,
    cleaning,
    features,
    inputs,
    profiling,
    maintenance,
    training,
    tuning,
    backtests,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the built-in jobs: public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Panel forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )

    forecast = add_command("forecast", _forecast)
    forecast.add_argument(
        "--train", required=True, help="the Parquet panel to learn from"
    )
    forecast.add_argument(
        "--config", required=True, type=Path, help="roles and options as JSON"
    )

    predict = add_command("predict", _predict)
    predict.add_argument(
        "--forecaster", required=True, help="the folder of a saved forecaster"
    )
    predict.add_argument(
        "--history", help="earlier rows, for a forecaster that continues series"
    )

    for subparser in (forecast, predict):
        subparser.add_argument(
            "--test", required=True, help="the Parquet panel to predict"
        )
    for subparser in (run, forecast, predict):
        subparser.add_argument("--out", required=True, help="the folder to write to")
    options = parser.parse_args(argv)
    options.action(options)


def _list_jobs(options: argparse.Namespace) -> None:
    """Describe the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a ready-made job and store what it returns as the table OUT/result."""
    spark = build_session()
    job = discover_jobs()[options.job]
    job_kwargs = (
        {"out_dir": options.out}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    Table(spark, f"{options.out}/result").replace(
        job(spark, options.data, **job_kwargs)
    )


def _forecast(options: argparse.Namespace) -> None:
    """Train on any panel and predict another, storing OUT/forecaster and OUT/predictions."""
    config = json.loads(options.config.read_text(encoding="utf-8"))
    forecaster = Forecaster.from_options(Roles(**config.pop("roles")), **config)
    spark = build_session()
    train = spark.read.parquet(options.train)
    test = spark.read.parquet(options.test)
    forecasts.publish_forecast(forecaster, train, test, options.out)


def _predict(options: argparse.Namespace) -> None:
    """Predict a panel with a saved forecaster, storing OUT/predictions."""
    spark = build_session()
    forecaster = FittedForecaster.load(spark, options.forecaster)
    history = spark.read.parquet(options.history) if options.history else None
    predictions = forecaster.predict(spark.read.parquet(options.test), history)
    Table(spark, f"{options.out}/predictions").replace(predictions)
