"""Run one job from the command line.

    python -m ledgerloom <job> <source_dir> [--out PATH] [--show N] [--master URL]

``<job>`` is a job name such as ``load_dimensions`` or ``daily_payment_totals``
(``python -m ledgerloom --list`` prints them).  The result is written as
Parquet to ``--out`` when given, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from ledgerloom import jobs
from ledgerloom.session import build_session


def job_names() -> list[str]:
    return sorted(name[len("run_"):] for name in dir(jobs) if name.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerloom", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir")
    spark = build_session(args.master) if args.master else build_session()
    result = getattr(jobs, f"run_{args.job}")(spark, args.source_dir)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
