"""Run one job over a ledger folder: ``python -m zakatflow JOB FOLDER [--out PATH] [--show N]``."""

from __future__ import annotations

import argparse

from .plans.catalog import JOBS
from .session import build_session


def main() -> None:
    p = argparse.ArgumentParser(prog="zakatflow", description="Run a ledger job over a folder of tables.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("folder", help="folder holding the ledger tables")
    p.add_argument("--out", help="write the result as Parquet to this new folder")
    p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    p.add_argument("--store", help="ledger store in which a change job publishes the changed ledger")
    p.add_argument("--master", default="local[*]")
    a = p.parse_args()
    spark = build_session(a.master)
    df = JOBS[a.job](spark, a.folder, **({"store": a.store} if a.store else {}))
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
