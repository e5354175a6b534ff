"""Run one job from the command line.

    python -m climetric <job> <landing_dir> [--output PATH] [--show N]

``<job>`` is any function of ``climetric.plans.jobs`` (for example
``policy_effect_on_energy`` or ``refresh_warehouse``).  With ``--output`` the
result is written there as Parquet; otherwise the first ``--show`` rows are
printed.  Under spark-submit the cluster's session settings apply.
"""

from __future__ import annotations

import argparse
import inspect

from climetric.plans import jobs
from climetric.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]}


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="climetric", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("landing_dir", help="folder holding the raw landing tables (<name>.parquet)")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"climetric-{args.job}")
    result = known[args.job](spark, args.landing_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
