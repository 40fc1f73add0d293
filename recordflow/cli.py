"""Command line: run one job from input location(s) to an output location.

    python -m recordflow.cli word_count IN OUT [--drop-empty]
    python -m recordflow.cli traffic_totals IN OUT [--rejects PATH]
    python -m recordflow.cli traffic_by_prefix IN OUT [--rejects PATH] [--route PREFIX=BUCKET ...] [--default BUCKET]
    python -m recordflow.cli traffic_charges IN OUT --tariffs PATH [--rejects PATH]
    python -m recordflow.cli salary_levels IN OUT [--rejects PATH] [--carry] [--fail]
    python -m recordflow.cli paired_records IN OUT [--lines N] [--keep-partial]
    python -m recordflow.cli days_to_repair IN OUT [--rejects PATH] [--shards N]
    python -m recordflow.cli repair_ranking_snapshots IN OUT [--sentinel BRAND]

IN is a parquet line table (file, byte_offset, value[, received_at]) or, with --text,
a folder of text files, each in UTF-8 or GBK.  The history of postings takes whole files,
which it adds to those in STORE:

    python -m recordflow.cli posting_history IN STORE
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from recordflow.operators.routing import DEFAULT_BUCKET
from recordflow.plans import billing, postings, service, traffic, words
from recordflow.streaming import history


def _route(text: str) -> tuple[str, int]:
    prefix, _, bucket = text.partition("=")
    return prefix, int(bucket)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="recordflow", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=[
        "word_count", "traffic_totals", "traffic_by_prefix", "salary_levels", "paired_records",
        "days_to_repair", "repair_ranking_snapshots", "traffic_charges", "posting_history",
    ])
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--text", action="store_true")
    p.add_argument("--rejects")
    p.add_argument("--fail", action="store_true", help="stop on a malformed line (traffic and salary jobs)")
    p.add_argument("--drop-empty", action="store_true")
    p.add_argument("--carry", action="store_true")
    p.add_argument("--keep-partial", action="store_true")
    p.add_argument("--lines", type=int, default=2, help="lines that make a record")
    p.add_argument("--route", action="append", type=_route, metavar="PREFIX=BUCKET", help="in place of the usual routes")
    p.add_argument("--default", type=int, default=DEFAULT_BUCKET, help="bucket of phones without a route")
    p.add_argument("--tariffs", help="table of prices by phone prefix")
    p.add_argument("--shards", type=int, default=1)
    p.add_argument("--sentinel", default=service.DEFAULT_SENTINEL)
    return p


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "traffic_charges" and not args.tariffs:
        parser.error("traffic_charges needs --tariffs")
    on_malformed = "fail" if args.fail else "set_aside"
    spark = SparkSession.builder.appName(f"recordflow-{args.job}").getOrCreate()
    if args.job == "word_count":
        words.run_word_count(spark, args.input, args.output, keep_empty=not args.drop_empty, text=args.text)
    elif args.job == "traffic_totals":
        traffic.run_traffic_totals(spark, args.input, args.output, args.rejects, on_malformed, args.text)
    elif args.job == "traffic_by_prefix":
        traffic.run_traffic_by_prefix(spark, args.input, args.output, args.rejects, on_malformed,
                                      dict(args.route) if args.route else None, args.default, args.text)
    elif args.job == "traffic_charges":
        billing.run_traffic_charges(spark, args.input, args.tariffs, args.output, args.rejects, args.text)
    elif args.job == "posting_history":
        history.run_posting_history(spark, args.input, args.output, args.text)
    elif args.job == "salary_levels":
        postings.run_salary_levels(spark, args.input, args.output, args.rejects, args.carry, on_malformed, args.text)
    elif args.job == "paired_records":
        postings.run_paired_records(spark, args.input, args.output, args.keep_partial, args.text, args.lines)
    elif args.job == "days_to_repair":
        service.run_days_to_repair(spark, args.input, args.output, shards=args.shards, rejects_path=args.rejects, text=args.text)
    else:
        service.run_ranking_snapshots(spark, args.input, args.output, args.sentinel, args.text)


if __name__ == "__main__":
    main()
