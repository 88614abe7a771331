"""Command line: run a job, publish the reports, or run a feed stream.

    python -m storepulse list
    python -m storepulse run top_daily_turnover_report --lake /data/lake --out /data/out/top10
    python -m storepulse reports --lake /data/lake --parquet-out /data/reports
    python -m storepulse reports --database lake --jdbc-url jdbc:mysql://db/shops --user u
    python -m storepulse copy-shops --jdbc-url jdbc:mysql://db/shops --user u --lake-out /data/lake
    python -m storepulse load-logs --lake /data/lake --database lake --mode append
    python -m storepulse refresh --database lake --feed /data/feed --journal /data/journal \\
        --jdbc-url jdbc:mysql://db/shops --driver com.mysql.cj.jdbc.Driver --user u
    python -m storepulse stream daily_shop_counts --lake /data/lake --out /data/s --checkpoint /data/ck

The database password is read from STOREPULSE_DB_PASSWORD unless --password gives it.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

STREAMS = ("ingest", "daily_shop_counts", "hourly_views", "sliding_views", "running_turnover",
           "feed_progress", "view_sessions", "daily_rollup")


def _job_names():
    from storepulse import jobs
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def _add_lake(parser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--lake", help="folder with one Parquet dataset per table")
    source.add_argument("--database", help="catalog database that holds the tables")


def _add_jdbc(parser, required: bool = False) -> None:
    parser.add_argument("--jdbc-url", required=required)
    parser.add_argument("--driver", help="class name of the JDBC driver")
    parser.add_argument("--user")
    parser.add_argument("--password", default=os.environ.get("STOREPULSE_DB_PASSWORD"))


def _jdbc_properties(args) -> dict[str, str]:
    return {k: v for k, v in (("driver", args.driver), ("user", args.user), ("password", args.password)) if v}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="storepulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a lake")
    run.add_argument("job")
    _add_lake(run)
    run.add_argument("--out", help="write the result as Parquet here (replaced whole)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    rep = sub.add_parser("reports", help="publish the seven report tables")
    _add_lake(rep)
    rep.add_argument("--parquet-out")
    _add_jdbc(rep)
    rep.add_argument("--shops-from-jdbc", action="store_true", help="read shop_info from the JDBC database")
    rep.add_argument("--only", nargs="+", help="publish only these report tables")
    cp = sub.add_parser("copy-shops", help="copy shop_info from the database into the lake after a key check")
    _add_jdbc(cp, required=True)
    cp.add_argument("--lake-out", required=True, help="Parquet folder; the table lands in <lake-out>/shop_info.parquet")
    load = sub.add_parser("load-logs", help="load both event logs into a catalog database")
    load.add_argument("--lake", required=True)
    load.add_argument("--database", required=True)
    load.add_argument("--mode", choices=("overwrite", "append", "ignore", "error"), default="overwrite")
    ref = sub.add_parser("refresh", help="add new feed messages and shops to a catalog database, then publish all reports")
    ref.add_argument("--database", required=True)
    ref.add_argument("--feed", required=True, help="folder that holds log_lines.parquet")
    ref.add_argument("--journal", required=True, help="folder that keeps what earlier refreshes have done")
    ref.add_argument("--reports-to-jdbc", action="store_true", help="publish to the JDBC database, not the catalog")
    _add_jdbc(ref, required=True)
    erase = sub.add_parser("erase-users", help="remove the identity of listed users from a catalog database")
    erase.add_argument("--database", required=True)
    erase.add_argument("--users", required=True, help="text file with one user id a line")
    erase.add_argument("--journal", required=True, help="folder that keeps what earlier erasures have done")
    st = sub.add_parser("stream", help="run a feed stream until it has consumed what is there")
    st.add_argument("name", choices=STREAMS)
    st.add_argument("--lake", required=True)
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--max-files-per-trigger", type=int)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0

    from storepulse.session import build_session
    spark = build_session(app_name=f"storepulse-{args.command}")

    if args.command == "run":
        from storepulse import jobs
        if args.job not in _job_names():
            parser.error(f"unknown job {args.job!r}; see 'list'")
        from storepulse.sources.lake import Lake
        df = getattr(jobs, args.job)(spark, args.lake or Lake(database=args.database))
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0

    if args.command == "reports":
        from storepulse.plans.reports import publish_report, run_report_suite
        from storepulse.sources.lake import Lake, ShopDatabase
        from storepulse.sources.sinks import JdbcSink, ParquetSink
        props = _jdbc_properties(args)
        if args.jdbc_url:
            sink = JdbcSink(args.jdbc_url, props)
        elif args.parquet_out:
            sink = ParquetSink(args.parquet_out)
        else:
            parser.error("give --jdbc-url or --parquet-out")
        shops = ShopDatabase(args.jdbc_url, properties=props) if args.shops_from_jdbc and args.jdbc_url else None
        lake = Lake(location=args.lake, database=args.database)
        summary = (publish_report(spark, args.only, lake, sink, shops) if args.only
                   else run_report_suite(spark, lake, sink, shops))
        summary.show(truncate=False)
        return 0

    if args.command == "copy-shops":
        from storepulse.plans.quality import copy_shop_dimension
        from storepulse.sources.lake import ShopDatabase
        from storepulse.sources.sinks import ParquetSink
        props = _jdbc_properties(args)
        lake = ParquetSink(args.lake_out, suffix=".parquet")
        copied = copy_shop_dimension(spark, ShopDatabase(args.jdbc_url, properties=props), lake)
        print(f"shop_info: {copied.count()} rows")
        return 0

    if args.command == "load-logs":
        from storepulse.sources.catalog import load_event_catalog
        from storepulse.sources.lake import Lake, load_inputs
        loaded = load_event_catalog(spark, load_inputs(spark, Lake(location=args.lake)), args.database, args.mode)
        loaded.groupBy("log").count().show()
        return 0

    if args.command == "refresh":
        from storepulse.plans.refresh import refresh_lake
        from storepulse.sources.lake import ShopDatabase, read_parquet_table
        from storepulse.sources.sinks import JdbcSink
        props = _jdbc_properties(args)
        sink = JdbcSink(args.jdbc_url, props) if args.reports_to_jdbc else None
        rows = refresh_lake(spark, read_parquet_table(spark, args.feed, "log_lines"),
                            ShopDatabase(args.jdbc_url, properties=props), args.database, args.journal, sink)
        rows.groupBy("report").count().show()
        return 0

    if args.command == "erase-users":
        from storepulse.plans.erasure import erase_users
        erase_users(spark, spark.read.schema("user_id bigint").csv(args.users), args.database, args.journal)
        return 0

    from storepulse.sources.lake import read_parquet_table
    from storepulse.streaming import jobs as streams
    from storepulse.streaming.source import feed_stream
    feed = feed_stream(spark, args.lake, max_files_per_trigger=args.max_files_per_trigger)
    if args.name == "running_turnover":
        queries = streams.start_running_turnover(feed, read_parquet_table(spark, args.lake, "shop_info"),
                                                 args.out, args.checkpoint)
    else:
        starter = {"ingest": streams.start_ingest, "daily_shop_counts": streams.start_daily_shop_counts,
                   "hourly_views": streams.start_hourly_views, "sliding_views": streams.start_sliding_views,
                   "feed_progress": streams.start_feed_progress, "view_sessions": streams.start_view_sessions,
                   "daily_rollup": streams.start_daily_rollup}[args.name]
        queries = starter(feed, args.out, args.checkpoint)
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
