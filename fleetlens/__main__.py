"""Command line: run one job over a folder of telemetry tables and write its result.

    spark-submit --py-files fleetlens.zip -m fleetlens <job> <folder> <output> [--format parquet]
    python -m fleetlens list

The session comes from the launcher (master, resources, ``spark.checkpoint.dir``);
the output is overwritten. Jobs that keep a lasting result also take where it is
and which captures to load:

    python -m fleetlens maintain_fleet_history <folder> <output> --target /data/history \\
        --from 2026-11-02 --until 2026-11-03
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from fleetlens import jobs


def available_jobs() -> dict[str, Callable]:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet per telemetry table")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, ...)")
    parser.add_argument("--target", help="folder that keeps the job's lasting result from run to run")
    parser.add_argument("--from", dest="start", type=dt.datetime.fromisoformat, help="first moment of the capture window")
    parser.add_argument("--until", dest="end", type=dt.datetime.fromisoformat, help="end of the window, not included")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.job == "list":
        for name, fn in sorted(registry.items()):
            doc = inspect.getdoc(fn)
            print(f"{name}: {doc.splitlines()[0]}" if doc else name)
        return 0
    if args.job not in registry or not args.folder or not args.output:
        parser.error("give a known job, a folder and an output path")
    chosen = {name: value for name in ("target", "start", "end") if (value := getattr(args, name)) is not None}
    if unknown := chosen.keys() - inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    from fleetlens.session import build_session

    spark = build_session(app_name=f"fleetlens-{args.job}")
    result = registry[args.job](spark, args.folder, **chosen)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
