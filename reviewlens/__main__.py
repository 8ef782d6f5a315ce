"""Run one job from the command line.

    python -m reviewlens JOB DATA_DIR [--set NAME=VALUE ...] [--out PATH] [--show N] [--master URL]

JOB is a job name from ``reviewlens.plans`` or ``reviewlens.streaming.jobs``
(for example ``most_reviewed_brands`` or ``correlation_study``). The result is
written as Parquet to ``--out`` or printed (``--show`` rows, default 20).
``--set`` gives a job's further arguments, such as ``--set out_dir=/data/run1``
to resume a run or name where a loader writes, or ``--set asin=B000000001``.
For ``analyse_dataset``, DATA_DIR is the folder of exports, and ``--set`` names
``dataset``, ``words_dir`` and ``out_dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

from reviewlens.session import build_session

JOB_MODULES = [
    "reviewlens.plans.rankings",
    "reviewlens.plans.reports",
    "reviewlens.plans.preparation",
    "reviewlens.plans.profiles",
    "reviewlens.plans.stats",
    "reviewlens.plans.segments",
    "reviewlens.plans.text",
    "reviewlens.plans.datasets",
    "reviewlens.plans.delivery",
    "reviewlens.plans.recommend",
    "reviewlens.plans.tagging",
    "reviewlens.plans.approx",
    "reviewlens.streaming.jobs",
]


def find_job(name: str):
    """The job function called ``name`` in the job modules."""
    for module_name in JOB_MODULES:
        job = getattr(importlib.import_module(module_name), name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def job_arguments(job: Callable, pairs: list[str]) -> dict[str, str | int]:
    """``NAME=VALUE`` pairs as arguments; only those that the job declares as whole numbers become numbers."""
    declared = inspect.signature(job).parameters
    options = dict(pair.split("=", 1) for pair in pairs)
    unknown = options.keys() - declared.keys()
    if unknown:
        raise SystemExit(f"{job.__name__} has no argument {', '.join(sorted(unknown))}")
    return {name: int(value) if str(declared[name].annotation).startswith("int") else value for name, value in options.items()}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m reviewlens", description="Run one review-analytics job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a further argument of the job; may be repeated")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    arguments = job_arguments(job, args.set)
    result = job(build_session(args.master), args.data_dir, **arguments)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
