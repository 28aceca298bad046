"""Command line: ``python -m scorebook nightly --store ROOT --staged FOLDER [--base FOLDER] [--database NAME]``.

Runs the nightly job (provision, refresh from all staged batches, publish the
four reports). Exits with status 1 when any stage fails.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scorebook")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="provision, refresh and publish")
    nightly.add_argument("--store", required=True, help="root folder of the mart store")
    nightly.add_argument("--staged", required=True, help="folder holding the staged_*.parquet deliveries")
    nightly.add_argument("--base", help="folder holding an existing mart as <table>.parquet")
    nightly.add_argument("--database", default="scorebook", help="catalog database for the published tables")
    nightly.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    from scorebook.plans.publish import nightly_run
    from scorebook.session import build_session
    from scorebook.sources.store import MartStore
    from scorebook.sources.tables import read_staged

    try:
        spark = build_session(master=args.master)
        store = MartStore(spark, args.store, database=args.database, base=args.base)
        for row in nightly_run(store, read_staged(spark, args.staged)).collect():
            print(f"{row.report_name}\t{row.row_count}")
    except Exception as error:  # any failed stage ends the run with a non-zero status
        print(f"nightly run failed: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
