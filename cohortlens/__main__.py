"""Command line: list the analyses, run one, or run the whole cohort profile.

    python -m cohortlens list
    python -m cohortlens query death_coverage_by_year --tables /data/cohort [--out /data/results/by_year] [--csv]
    python -m cohortlens profile --tables /data/cohort --shared /data/shared
    python -m cohortlens profile --catalog census_persons=research.census ... --hospital-tables "{type}_hes_{year}_std" --shared /data/shared

``--shared`` sets ``spark.checkpoint.dir``, the folder the cluster shares, under
which writing analyses put their tables. ``--master`` is only for local runs;
on a cluster, ``spark-submit`` supplies it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cohortlens import jobs, steps


def analyses() -> dict:
    """Public ``name(spark, tables_dir)`` functions of :mod:`cohortlens.jobs` and :mod:`cohortlens.steps`."""
    out = {}
    for module in (jobs, steps):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and all(p.default is not p.empty for p in params[2:]):
                out.setdefault(name, fn)
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse ``argv`` and run the command; returns the exit status."""
    p = argparse.ArgumentParser(prog="cohortlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the analyses")
    q = sub.add_parser("query", help="run one analysis")
    q.add_argument("name")
    pr = sub.add_parser("profile", help="run every analysis, resuming a stopped run")
    for s in (q, pr):
        s.add_argument("--tables", help="folder of <table>.parquet inputs")
        s.add_argument("--catalog", action="append", default=[], metavar="INPUT=TABLE", help="read one input from this catalog table instead of the folder")
        s.add_argument("--hospital-tables", metavar="PATTERN", help="read hospital data from one catalog table per type and year, e.g. {type}_hes_{year}_std")
        s.add_argument("--shared", help="shared folder for written tables (spark.checkpoint.dir)")
        s.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    pr.add_argument("--run", help="name of the run folder; it resumes a stopped run and refuses other inputs")
    pr.add_argument("--estimates-csv", help="population estimates as a headed CSV instead of the Parquet table")
    q.add_argument("--out", help="write the result here instead of showing it")
    q.add_argument("--csv", action="store_true", help="write headed CSV instead of Parquet")
    q.add_argument("--show", type=int, default=50, help="rows to show when not writing")
    args = p.parse_args(argv)

    table = analyses()
    if args.cmd == "list":
        for name, fn in sorted(table.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}" + (f"  -  {doc[0]}" if doc else ""))
        return 0

    from cohortlens.session import build_session, sizing_conf
    from cohortlens.sources.sinks import write_csv, write_parquet
    from cohortlens.sources.tables import SCHEMAS, CohortTables, input_bytes

    conf = {"spark.checkpoint.dir": args.shared} if args.shared else {}
    spark = build_session(args.master, conf=conf)
    if args.shared:
        spark.sparkContext.setCheckpointDir(args.shared)
    tables = CohortTables(spark, args.tables, dict(pair.split("=", 1) for pair in args.catalog), args.hospital_tables)
    given = [name for name in SCHEMAS if args.tables or name in tables.names or (name == "hospital_episodes" and tables.yearly)]
    for key, value in sizing_conf(input_bytes(spark, [path for name in given for path in tables.files(name)]), spark.sparkContext.defaultParallelism).items():
        spark.conf.set(key, value)
    if args.cmd == "profile":
        manifest = jobs.cohort_profile_run(spark, tables, run=args.run, estimates_csv=args.estimates_csv)
        manifest.show(100, truncate=False)
        return 0
    if args.name not in table:
        print(f"unknown analysis {args.name!r}; see: python -m cohortlens list", file=sys.stderr)
        return 2
    df = table[args.name](spark, tables)
    if args.out:
        (write_csv if args.csv else write_parquet)(df, args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
