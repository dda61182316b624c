"""Command line: ``spark-submit -m pantau <command> ...`` or ``python -m pantau <command> ...``.

Commands:

- ``ingest --topic-path P --lake L --quarantine Q --checkpoint C [--kafka-topic T --kafka-servers S]``
- ``curate-day --lake L --table T [--format parquet|json] [--day YYYY-MM-DD] [--search S] [--append]``
- ``curate-all --lake L --table T [--format parquet|json]``
- ``refresh-marts --table T [--database D]``
- ``report NAME --tables DIR [--out PATH]``: run one report over a tables folder.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from .plans import feed_reports, jobs, lake_reports, stream_reports, warehouse_reports
from .sources import feed, lake
from .streaming import jobs as stream_jobs


def _report(name: str):
    for mod in (warehouse_reports, lake_reports, feed_reports, stream_reports):
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    if name == "refresh_marts":
        return jobs.refresh_marts_report
    raise SystemExit(f"unknown report {name}")


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="pantau")
    sub = p.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest")
    ing.add_argument("--topic-path")
    ing.add_argument("--kafka-topic")
    ing.add_argument("--kafka-servers")
    ing.add_argument("--lake", required=True)
    ing.add_argument("--quarantine", required=True)
    ing.add_argument("--checkpoint", required=True)
    cd = sub.add_parser("curate-day")
    cd.add_argument("--lake", required=True)
    cd.add_argument("--table", required=True)
    cd.add_argument("--day")
    cd.add_argument("--search")
    cd.add_argument("--append", action="store_true")
    ca = sub.add_parser("curate-all")
    ca.add_argument("--lake", required=True)
    ca.add_argument("--table", required=True)
    for curation in (cd, ca):
        curation.add_argument("--format", choices=("parquet", "json"), default="parquet")
    rm = sub.add_parser("refresh-marts")
    rm.add_argument("--table", required=True)
    rm.add_argument("--database", default="pantau_marts")
    rp = sub.add_parser("report")
    rp.add_argument("name")
    rp.add_argument("--tables", required=True)
    rp.add_argument("--out")
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"pantau-{args.command}").getOrCreate()
    if args.command == "ingest":
        if args.kafka_topic:
            stream = feed.read_post_stream(spark, "kafka", topic=args.kafka_topic,
                                           options={"kafka.bootstrap.servers": args.kafka_servers})
        else:
            stream = feed.read_post_stream(spark, "parquet", args.topic_path)
        stream_jobs.ingest_stream(stream, args.lake, args.quarantine, args.checkpoint)
    elif args.command == "curate-day":
        day = dt.date.fromisoformat(args.day) if args.day else None
        jobs.curate_day(spark, lake.scan_lake(spark, args.lake, fmt=args.format), day, args.table, args.search,
                        mode="append" if args.append else "overwrite")
    elif args.command == "curate-all":
        jobs.curate_lake_days(spark, lake.scan_lake(spark, args.lake, fmt=args.format), args.table)
    elif args.command == "refresh-marts":
        jobs.refresh_marts(spark, spark.table(args.table), args.database).show()
    elif args.command == "report":
        df = _report(args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
