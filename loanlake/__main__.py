"""Command line: run a job with spark-submit or `python -m loanlake`.

    python -m loanlake full-refresh --data /landed --out /warehouse/mortgage
    python -m loanlake full-refresh-files --landing /landing/text --archives /landing/zip --out /warehouse/mortgage
    python -m loanlake incremental --landing /landing/text --archives /landing/zip \\
        --out /warehouse/mortgage --checkpoint /shared/checkpoints/mortgage
    python -m loanlake job seller_share_by_year --data /landed --out /reports/seller_share
    python -m loanlake list
"""

from __future__ import annotations

import argparse
import inspect

from .plans import archives, audits, credit, origination, performance, publish
from .session import build_session
from .streaming import refresh

JOB_MODULES = (origination, performance, credit, audits, archives, publish)


def available_jobs() -> dict:
    """Every job function `(spark, data_dir)` of the plans modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loanlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-refresh", help="rebuild every published table from all landed data")
    full.add_argument("--data", required=True)
    full.add_argument("--out", required=True)
    files = sub.add_parser("full-refresh-files", help="rebuild every published table from landed text and ZIP files")
    files.add_argument("--landing", required=True)
    files.add_argument("--archives")
    files.add_argument("--out", required=True)
    inc = sub.add_parser("incremental", help="process newly landed files and republish")
    inc.add_argument("--landing", required=True)
    inc.add_argument("--archives")
    inc.add_argument("--out", required=True)
    inc.add_argument("--checkpoint", required=True)
    inc.add_argument("--files-per-trigger", type=int)
    job = sub.add_parser("job", help="run one job and write its result as Parquet (or show it)")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--out")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(available_jobs()):
            print(name)
        return
    spark = build_session()
    if args.command == "full-refresh":
        publish.full_refresh(spark, args.data, args.out).orderBy("originate_year").show(200, truncate=False)
    elif args.command == "full-refresh-files":
        summary = publish.full_refresh_from_files(spark, args.landing, args.archives, args.out)
        summary.orderBy("originate_year").show(200, truncate=False)
    elif args.command == "incremental":
        summary = refresh.incremental_refresh(spark, args.landing, args.archives, args.out, args.checkpoint,
                                              args.files_per_trigger)
        summary.orderBy("originate_year").show(200, truncate=False)
    else:
        result = available_jobs()[args.name](spark, args.data)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
