"""Run one job from the command line.

    python -m logloom <module>.<job> <base_dir> [<output_folder>]

Without an output folder the first rows are shown; with one the result is written as parquet.
Example: ``python -m logloom adlog.area_report /data/day=20260302 /reports/area``.
"""

from __future__ import annotations

import importlib
import sys

from logloom.session import build_session


def main(argv: list[str]) -> int:
    """Parse the arguments, run the job and show or write its result."""
    if len(argv) < 2:
        print(__doc__)
        return 2
    module_name, _, job_name = argv[0].rpartition(".")
    job = getattr(importlib.import_module(f"logloom.plans.{module_name}"), job_name)
    spark = build_session(f"logloom-{job_name}")
    result = job(spark, argv[1])
    if len(argv) > 2:
        result.write.mode("overwrite").parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
