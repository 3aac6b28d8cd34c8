"""Run one job from the command line.

    python -m plantpulse summaries.device_summary /data/tables --show 20
    python -m plantpulse reports.dashboard /data/tables --output /data/out/dashboard
    python -m plantpulse plans.topic.start_positions /data/tables --param group_id=telemetry-archiver

JOB is ``<module>.<function>`` under ``plantpulse.plans`` (batch jobs) or
``plantpulse.streaming.jobs`` (streaming jobs run to completion), or a full
dotted path inside the package. Results are shown, or written as Parquet to
a new folder given with ``--output``.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

from plantpulse.session import build_session


def resolve(job: str) -> Callable:
    """The job function named by ``job``."""
    module_name, _, function = job.rpartition(".")
    candidates = [f"plantpulse.plans.{module_name}", f"plantpulse.{module_name}", f"plantpulse.streaming.{module_name}"]
    if module_name.startswith("plantpulse."):
        candidates.insert(0, module_name)
    for candidate in candidates:
        try:
            module = importlib.import_module(candidate)
        except ModuleNotFoundError:
            continue
        if callable(getattr(module, function, None)):
            return getattr(module, function)
    raise SystemExit(f"unknown job {job!r}")


def parse_params(pairs: list[str]) -> dict[str, object]:
    params: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        params[key] = int(value) if value.lstrip("-").isdigit() else value
    return params


def main(argv: list[str] | None = None, spark=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m plantpulse", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("folder", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    session = spark or build_session(**{"spark.ui.enabled": "true" if args.ui else "false"})
    frame = resolve(args.job)(session, args.folder, **parse_params(args.param))
    if args.output:
        frame.write.mode("errorifexists").parquet(args.output)
    else:
        frame.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
