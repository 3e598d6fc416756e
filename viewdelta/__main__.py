"""Run one job from the command line and write its result to a new folder.

    python -m viewdelta refresh_impact /data/procurement --out /shared/results
    python -m viewdelta --list

On a cluster, submit the module with ``spark-submit`` and set ``spark.checkpoint.dir`` to a
shared folder; with ``--master`` a local session is built for trying a job out.
"""

from __future__ import annotations

import argparse
import sys

from viewdelta.plans import (all_workflows, audit, catch_up, changes, components, direct_refresh, join_candidates, joins,
                             refresh, subsidiaries, supplier_report, view_history, workflows)
from viewdelta.streaming import jobs as streaming

MODULES = (refresh, all_workflows, catch_up, changes, joins, audit, components, direct_refresh,
           join_candidates, subsidiaries, supplier_report, view_history, workflows, streaming)


def jobs() -> dict:
    """Every public job function of ``(spark, data_dir)`` by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir"):
                    found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="viewdelta", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet table per name")
    parser.add_argument("--out", help="folder to write the result to (a new subfolder is created)")
    parser.add_argument("--master", help="build a session with this master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name}: {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    from viewdelta.session import OUTPUT_DIR_CONF, build_session, new_output_dir
    extra = {OUTPUT_DIR_CONF: args.out} if args.out else None
    spark = build_session(args.master, app_name=f"viewdelta-{args.job}", extra=extra)
    result = available[args.job](spark, args.data_dir)
    path = new_output_dir(spark, f"result_{args.job}")
    result.write.parquet(path)
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
