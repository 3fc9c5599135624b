"""Command line: run one job over a folder of shop extracts.

    python -m shopmarts list
    python -m shopmarts run marketing_mart /data/shop --out /data/marts/marketing_mart
    python -m shopmarts run refresh_ledger /data/shop
    python -m shopmarts run stream_daily_orders /data/shop --show 20
    python -m shopmarts run item_ledger /data/shop --explain
    python -m shopmarts stream daily_orders /landing/shop_orders --work /shared/streams/daily_orders

Without ``--out`` the result is counted (and optionally shown). Set
``spark.checkpoint.dir`` to shared storage when running on a cluster; jobs
that publish tables or keep streaming state write under it.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from shopmarts.plans.context import RUN_DATE_CONF
from shopmarts.plans.jobs import JOBS
from shopmarts.session import build_session
from shopmarts.streaming import jobs as streams

# Streams by name; ledger_movements takes two landing folders (shipments, returns).
STREAMS = {
    "current_orders": streams.start_current_orders,
    "daily_orders": streams.start_daily_orders,
    "ledger_movements": streams.start_ledger_movements,
    "reported_spend": streams.start_reported_spend,
    "monthly_commission": streams.start_monthly_commission,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopmarts")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding <table>.parquet extracts")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of running")
    run.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="run date (default: today)")
    run.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    run.add_argument("--shuffle-partitions", type=int, default=200)
    stream = sub.add_parser("stream", help="keep a result table up to date from landing folders")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("sources", nargs="+", help="landing folder(s) of the change-log files")
    stream.add_argument("--work", required=True, help="shared folder for the checkpoint, state and result")
    stream.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="run date (default: today)")
    stream.add_argument("--max-files", type=int, default=100, help="files per micro-batch")
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    stream.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    if args.command == "stream":
        spark = build_session(master=args.master)
        start = STREAMS[args.name]
        options = dict(max_files=args.max_files, available_now=args.once)
        if args.name == "monthly_commission":
            query, _ = start(spark, *args.sources, args.work, args.as_of, **options)
        else:
            query, _ = start(spark, *args.sources, args.work, **options)
        query.awaitTermination()
        return 0

    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    spark.conf.set(RUN_DATE_CONF, args.as_of.isoformat())
    try:
        df = JOBS[args.job](spark, args.data_dir)
    finally:
        spark.conf.unset(RUN_DATE_CONF)
    if args.explain:
        df.explain("formatted")
    elif args.out:
        df.write.mode("errorifexists").parquet(args.out)
    elif args.show:
        df.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {df.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
