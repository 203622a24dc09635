"""Command-line entry point: run one job over a data folder.

    python -m orgframe stats_report /lake/current --show 5
    spark-submit --py-files orgframe.zip orgframe/cli.py import_feeds_quarantine /lake/in --out /lake/out/employee
    python -m orgframe import-files DEPTS.csv 'staff/*.csv.gz' /lake/v7 --quarantine

The result is shown, or written as Parquet with ``--out``.  Spark settings
come from ``spark-submit`` / ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import sys

from orgframe.plans import analysis, feeds, hierarchy, history, imports, report, tables

MODULES = (report, feeds, hierarchy, tables, imports, history, analysis)


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_argcount == 2 and code.co_varnames[:2] == ("spark", "data_dir"):
                found[name] = fn
    return found


def import_files_main(argv: list[str]) -> int:
    """Import department and staff CSV files (plain or gzipped) into a new dataset folder."""
    parser = argparse.ArgumentParser(prog="orgframe import-files", description=import_files_main.__doc__)
    parser.add_argument("department_csv")
    parser.add_argument("staff_csv", help="file, folder or glob of staff CSV files")
    parser.add_argument("target", help="dataset folder to create (must not exist)")
    parser.add_argument("--quarantine", action="store_true", help="set bad lines aside instead of rejecting the import")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from orgframe.plans.imports import import_files

    spark = SparkSession.builder.appName("orgframe-import-files").getOrCreate()
    import_files(spark, args.department_csv, args.staff_csv, args.target, quarantine=args.quarantine)
    print(f"published {args.target}")
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "import-files":
        return import_files_main(argv[1:])
    available = jobs()
    parser = argparse.ArgumentParser(prog="orgframe", description="Run one workforce data job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder with one Parquet dataset per table")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"orgframe-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
