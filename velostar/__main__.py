"""Run one job from the command line.

    python -m velostar build_star /data/raw
    python -m velostar top_selling_products /data/raw --show 20
    python -m velostar monthly_revenue /data/raw --out /data/reports/monthly_revenue

Tables the jobs write go under the session's spark.checkpoint.dir (pass it with
``spark-submit --conf``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from velostar.plans import analyses, jobs
from velostar.streaming import orders as streams


def available_jobs() -> dict:
    found = {}
    for module in (jobs, analyses, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = inspect.signature(fn).parameters
            required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
            if fn.__module__ == module.__name__ and required == ["spark", "raw_dir"] and not name.startswith(("_", "run_")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="velostar", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("raw_dir", help="folder holding <table>.parquet for each raw extract")
    parser.add_argument("--out", help="write the result as Parquet to this path, which must not exist")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"velostar-{args.job}").getOrCreate()
    result = known[args.job](spark, args.raw_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
