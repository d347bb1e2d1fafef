"""Command line: run one job over a data folder.

    python -m statvault JOB DATA_FOLDER [--out PATH] [--show N] [--master URL]

JOB is any function of ``statvault.plans.queries`` or ``statvault.streaming.ingest``
taking (spark, folder), e.g. ``materialize_mart`` or ``incremental_ingest``.
With ``--out`` the result is written as Parquet; otherwise N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from statvault.plans import queries
from statvault.session import build_session
from statvault.streaming import ingest


def jobs() -> dict:
    found = {}
    for module in (queries, ingest):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m statvault", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
