"""Command-line runner: `python -m ledgerflow JOB EXPORT_FOLDER [--text] [--out FOLDER] [--address A] [--tz ZONE]`.

Runs one job over a folder of landed export tables (or, with --text, of raw
comma-separated exports transactions.csv, vout.csv and vin.csv) and saves its
result as Parquet in --out (which must not exist yet).  Submit it with spark-submit to
run on a cluster; the session's spark.checkpoint.dir must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerflow.jobs import JOBS
from ledgerflow.ledger import Ledger
from ledgerflow.sources.sinks import write_result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder of landed export tables (btc_tx.parquet, btc_vout.parquet, ...)")
    parser.add_argument("--out", help="folder for the result; refused if it exists")
    parser.add_argument("--address", help="address to trace, braces included")
    parser.add_argument("--tz", help="time zone of month labels")
    parser.add_argument("--text", action="store_true",
                        help="the folder holds raw transactions.csv, vout.csv and vin.csv")
    parser.add_argument("--clean", help="folder of clean tables written by write_clean_tables, read instead of "
                                        "de-duplicating the exports again")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    job = JOBS[args.job]
    params = inspect.signature(job).parameters
    kwargs = {k: v for k, v in (("address", args.address), ("tz", args.tz)) if v is not None and k in params}
    if args.text:
        source = Ledger.from_text(spark, args.root)
    elif args.clean:
        source = Ledger(spark, args.root, clean_root=args.clean)
    else:
        source = args.root
    result = job(spark, source, **kwargs)
    if args.out:
        write_result(result, args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
