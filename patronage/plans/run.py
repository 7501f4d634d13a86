"""Run one job from the command line and write its result as Parquet.

    python -m patronage.plans.run JOB DATA_DIR OUTPUT_DIR

``OUTPUT_DIR`` must not exist yet; the job's result is written there.  The
session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from patronage.plans.registry import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"patronage-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
