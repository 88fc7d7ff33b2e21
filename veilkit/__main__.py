"""Run one job and write its result as Parquet.

    python -m veilkit JOB INPUT_FOLDER OUTPUT_FOLDER [--master URL]

``python -m veilkit --list`` prints the job names. The output folder must
not exist yet; the job's DataFrame is written there in parallel.
"""

from __future__ import annotations

import argparse
import inspect

from veilkit import jobs
from veilkit.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ \
                and params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m veilkit", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the job names")
    if argv is None:
        import sys
        argv = sys.argv[1:]
    if "--list" in argv:
        print("\n".join(job_names()))
        return
    args = parser.parse_args(argv)
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(master=args.master)
    getattr(jobs, args.job)(spark, args.input).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
