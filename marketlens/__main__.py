"""Command line: run the whole pipeline, or one job and write its result.

    python -m marketlens run SOURCE TARGET [--expected counts.json]
    python -m marketlens job NAME SOURCE OUTPUT
    python -m marketlens list
"""

from __future__ import annotations

import argparse
import json
import sys

from marketlens import jobs
from marketlens.plans.end_to_end import run_pipeline
from marketlens.session import build_session

SKIP = {"warehouse"}


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and n not in SKIP
                  and getattr(f, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("run", help="land, gate, build and check; writes the check report")
    p.add_argument("source")
    p.add_argument("target")
    p.add_argument("--expected", help="JSON file mapping table name to expected row count")
    j = sub.add_parser("job", help="run one job and write its result as Parquet")
    j.add_argument("name", choices=job_names())
    j.add_argument("source")
    j.add_argument("output")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if args.command == "run":
        expected = json.load(open(args.expected)) if args.expected else None
        report = run_pipeline(spark, args.source, args.target, expected)
        report.write.mode("overwrite").parquet(f"{args.target.rstrip('/')}/quality_report")
        failed = report.where("status = 'error'").count()
        print(f"checks with errors: {failed}")
        return 1 if failed else 0
    getattr(jobs, args.name)(spark, args.source).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
