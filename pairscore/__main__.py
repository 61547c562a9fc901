"""Run one job over a data folder: ``python -m pairscore JOB --data FOLDER [--out PATH]``.

Without ``--out`` the first rows of the result are printed; with it the result
is saved as Parquet at that path.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pairscore.plans import corpus, counting, deliveries, outputs, ranking, reports, saved_stages, sketches, text_sources, trends, usage
from pairscore.streaming import jobs as streaming_jobs

MODULES = [ranking, corpus, counting, saved_stages, outputs, reports, trends, sketches, usage, text_sources, deliveries, streaming_jobs]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return job
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="pairscore", description=__doc__)
    parser.add_argument("job", help="job name, e.g. top_pairs")
    parser.add_argument("--data", required=True, help="folder holding the input tables as Parquet")
    parser.add_argument("--out", help="save the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args()
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"pairscore {args.job}").getOrCreate()
    result = job(spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
