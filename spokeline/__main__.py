"""Command line: run a job over a folder of tables and write its result.

    spark-submit -m spokeline run kpi_avg_revenue --tables /data/bikeshare --out /out/kpi2
    python -m spokeline refresh --tables /data/bikeshare --store /shared/bikeshare
    python -m spokeline curate-stream --tables /data/bikeshare --continuous
    python -m spokeline list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from spokeline.session import build_session

PLAN_MODULES = ["layers", "curated", "history", "changes", "kpi", "reports", "risk", "governed",
                "ingest", "scoring"]
# Building blocks that share the job signature but are not jobs themselves.
HELPERS = {"raw_tables", "validated"}


def jobs() -> dict:
    """Every plan function taking (spark, tables_dir), by name."""
    import importlib

    found = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"spokeline.plans.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == mod.__name__ and params[:2] == ["spark", "tables_dir"]
                    and not fname.startswith("_") and fname not in HELPERS):
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spokeline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet")
    run.add_argument("--as-of", dest="as_of")
    refresh = sub.add_parser("refresh", help="nightly end-to-end refresh")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--store")
    refresh.add_argument("--as-of", dest="as_of")
    stream = sub.add_parser("curate-stream", help="merge raw loads into the curated fact")
    stream.add_argument("--tables", required=True)
    stream.add_argument("--work")
    stream.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    spark = build_session()
    if args.command == "run":
        fn = jobs()[args.job]
        kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
        fn(spark, args.tables, **kwargs).write.mode("overwrite").format(args.format).save(args.out)
    elif args.command == "refresh":
        from spokeline.plans.refresh import full_refresh
        kwargs = {"as_of": args.as_of} if args.as_of else {}
        full_refresh(spark, args.tables, store_root=args.store, **kwargs).show(truncate=False)
    elif args.command == "curate-stream":
        from spokeline.plans.layers import raw_tables
        from spokeline.session import stable_work_dir
        from spokeline.streaming.curate import STATE_FORMAT, start_curation_stream
        work = args.work or stable_work_dir(spark, STATE_FORMAT, args.tables)
        query, _ = start_curation_stream(raw_tables(spark, args.tables), work,
                                         available_now=not args.continuous)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
