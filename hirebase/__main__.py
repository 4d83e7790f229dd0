"""Command line: run one job against table locations.

    python -m hirebase migrate --landing <folder> --target <folder> [--files] [--on-malformed reject]
    python -m hirebase quarterly --tables <folder> --output <folder> [--year 2021]
    python -m hirebase above-average --tables <folder> --output <folder> [--year 2021]
    python -m hirebase backup --tables <folder> --backup-root <folder>
    python -m hirebase reset --tables <folder>

``--landing`` is a folder holding a ``landing_lines`` Parquet table, or with
``--files`` a folder of landed CSV files laid out as
``batch_id=<n>/<file name>``.  The session is taken from the environment
(``spark-submit`` settings); nothing is hard-wired to a cluster.
"""

from __future__ import annotations

import argparse

from hirebase import config, entrypoints
from hirebase.plans import migrate as migrate_plan
from hirebase.sources.landing import read_landing_files, read_landing_lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hirebase")
    sub = parser.add_subparsers(dest="command", required=True)
    m = sub.add_parser("migrate", help="load landed batches, all or nothing per batch")
    m.add_argument("--landing", required=True)
    m.add_argument("--target", required=True)
    m.add_argument("--files", action="store_true", help="read landed CSV files instead of a lines table")
    m.add_argument("--on-malformed", choices=migrate_plan.ON_MALFORMED, default="abort",
                   help="refuse a batch holding a malformed line (abort) or set such lines aside (reject)")
    for name in ("quarterly", "above-average"):
        r = sub.add_parser(name, help=f"{name} hires report, stored as JSON records")
        r.add_argument("--tables", required=True)
        r.add_argument("--output", required=True)
        r.add_argument("--year", type=int, default=2021)
    b = sub.add_parser("backup", help="back the hiring tables up to a new Avro folder")
    b.add_argument("--tables", required=True)
    b.add_argument("--backup-root", required=True)
    z = sub.add_parser("reset", help="empty jobs, departments and employees")
    z.add_argument("--tables", required=True)
    args = parser.parse_args(argv)

    spark = config.build_session()
    if args.command == "migrate":
        landing = read_landing_files(spark, args.landing) if args.files else read_landing_lines(spark, args.landing)
        result = migrate_plan.migrate(spark, landing, args.target, on_malformed=args.on_malformed)
    elif args.command == "quarterly":
        result = entrypoints.quarterly_hires_report(spark, args.tables, args.year, args.output)
    elif args.command == "above-average":
        result = entrypoints.departments_above_average_report(spark, args.tables, args.year, args.output)
    elif args.command == "backup":
        result = entrypoints.backup_tables_avro(spark, args.tables, args.backup_root)
    else:
        result = entrypoints.reset_hiring_tables(spark, args.tables)
    result.show(truncate=False)


if __name__ == "__main__":
    main()
