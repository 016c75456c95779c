"""Command line: run one job over a data folder.

    python -m adspark kpi_by_region /data/adlog --out /data/reports/kpi_by_region
    python -m adspark event_tag_counts /data/adlog --show 20
    python -m adspark adhoc_sql_over_log /data/adlog --param "sql=select count(*) from log" --show 1
    python -m adspark daily_user_profiles /data/adlog --param day=2026-03-08 --out /data/profiles/rows
    python -m adspark --list

Results go to ``--out`` as Parquet (or JSON with ``--format json``); with
``--show N`` the first N rows are printed instead.
"""

from __future__ import annotations

import argparse
import sys

from adspark.jobs import JOB_NAMES, job
from adspark.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adspark", description="Run an ad-log analytics job with Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--show", type=int, metavar="N", help="print the first N rows instead of writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="extra Spark setting")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="job parameter, e.g. day=2026-03-08")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(JOB_NAMES))
        return 0
    if not args.job or not args.data_dir or not (args.out or args.show):
        parser.error("give a job, a data folder, and --out or --show")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"adspark-{args.job}", master=args.master, conf=conf)
    params = dict(item.split("=", 1) for item in args.param)
    result = job(args.job)(spark, args.data_dir, **params)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
