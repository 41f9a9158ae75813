"""Run one query function from the command line and store its result as Parquet.

    python -m editpulse.run editpulse.plans.dump:batch_flag_bursts /data/tables /data/out/flags

The first argument names a function of ``(spark, tables_dir)`` as ``module:function``; the result
is written to the output folder, which must not exist yet. ``--conf key=value`` adds Spark settings
on top of :data:`editpulse.session.SCALE_SETTINGS`.
"""

from __future__ import annotations

import argparse
import importlib

from editpulse.session import create_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("query", help="module:function, for example editpulse.plans.dump:batch_flag_bursts")
    parser.add_argument("tables_dir", help="folder with one Parquet table per input")
    parser.add_argument("out", help="new folder for the result")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting as key=value")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.partition(":")
    query = getattr(importlib.import_module(module_name), function_name)
    overrides = dict(item.split("=", 1) for item in args.conf)
    spark = create_session(f"editpulse {function_name}", **overrides)
    query(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
