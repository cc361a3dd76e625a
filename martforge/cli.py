"""Run one job by name and store or show its result.

    spark-submit martforge/cli.py order_analytics /data/raw --out /data/marts/order_analytics
    python -m martforge.cli check_suite /data/raw --show 40
    python -m martforge.cli scheduled_shop_runs /data/raw --set schema=shop --set moments=2024-07-01,2024-07-02
    python -m martforge.cli --list

``tables_dir`` holds one Parquet table per name.  ``--out`` writes the result
as Parquet to a new folder (an existing folder is refused, never replaced).
``--set`` gives a job's own parameter; its default decides how the text is read.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

JobFn = Callable


def available_jobs() -> dict[str, JobFn]:
    """Every ``<name>_job`` function of the job modules, by ``name``."""
    import martforge.jobs
    from martforge.plans import project

    jobs: dict[str, JobFn] = {}
    modules = [importlib.import_module(f"martforge.jobs.{m.name}") for m in pkgutil.iter_modules(martforge.jobs.__path__)]
    for module in [*modules, project]:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return jobs


def parameters(job: JobFn, settings: list[str]) -> dict[str, object]:
    """``name=value`` texts as arguments of ``job``.  Where the default is a whole number
    so is the value, and where it is a tuple, commas part the values."""
    known = {p.name: p.default for p in inspect.signature(job).parameters.values() if p.default is not p.empty}
    found: dict[str, object] = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"no parameter {name!r}; the job has: {', '.join(known) or 'none'}")
        default = known[name]
        found[name] = int(value) if isinstance(default, int) else tuple(value.split(",")) if isinstance(default, tuple) else value
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a martforge job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. order_analytics")
    parser.add_argument("tables_dir", nargs="?", help="folder of raw Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="set a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("a job name and a tables folder are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    settings = parameters(jobs[args.job], args.set)
    from martforge.session import build_session

    spark = build_session(app_name=f"martforge-{args.job}")
    result = jobs[args.job](spark, args.tables_dir, **settings)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
