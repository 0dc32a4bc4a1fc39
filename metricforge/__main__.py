"""Run one job from the command line.

    python -m metricforge [--as-of DATE] JOB SOURCE_DIR [OUTPUT_DIR]

JOB is a job name such as ``customer_value_mart`` or ``statistical_qc``
(the ``<name>_job`` functions of :mod:`metricforge.plans`). The result is
written as Parquet to OUTPUT_DIR, or its row count is printed. ``--as-of`` is
the run's date (see :mod:`metricforge.plans.runs`).
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import os
import pkgutil


def find_job(name: str):
    """The ``<name>_job`` function of the plans package."""
    import metricforge.plans as plans

    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"metricforge.plans.{info.name}")
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    """Parse arguments, run the job and write or count its result."""
    parser = argparse.ArgumentParser(prog="metricforge", description=__doc__.splitlines()[0])
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("output_dir", nargs="?")
    args = parser.parse_args(argv)
    if args.as_of:
        os.environ["METRICFORGE_AS_OF"] = args.as_of.isoformat()
    from metricforge.session import build_session

    job = find_job(args.job)
    spark = build_session()
    df = job(spark, args.source_dir)
    if args.output_dir:
        df.write.mode("overwrite").parquet(args.output_dir)
    else:
        print(df.count())


if __name__ == "__main__":
    main()
