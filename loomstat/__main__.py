"""Run a named job: ``python -m loomstat JOB BASE_DIR [--output PATH] [--show N]``.

Without ``--output`` the first rows are printed; with it the result is written as Parquet
(``--format csv`` for CSV, arrays rendered as text).
"""

from __future__ import annotations

import argparse

from loomstat.jobs import JOBS
from loomstat.session import build_session
from loomstat.sources.sinks import write_csv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loomstat", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.base_dir)
    if args.output is None:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.output, header=True)
    else:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
