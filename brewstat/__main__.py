"""Run one query from the command line.

    python -m brewstat list
    python -m brewstat run cac_ltv_by_channel --root /data/raw [--out /data/out/cac_ltv] [--show 20]

``--out`` writes the result as Parquet (overwriting); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from brewstat import plans

MODULES = (plans.marts, plans.quality, plans.timeseries, plans.demand, plans.retention, plans.rfm,
           plans.attribution, plans.economics, plans.approx, plans.reporting, plans.campaigns, plans.panel_refresh)


def available() -> dict[str, object]:
    """Every public query function (parameters spark and root) of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_root = [p.name for p in params[:2]] == ["spark", "root"]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_root and optional_rest and "DataFrame" in str(sig.return_annotation):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="brewstat")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("query")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet for the raw feeds")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    queries = available()
    if args.command == "list":
        for name in sorted(queries):
            doc = (inspect.getdoc(queries[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    from brewstat.session import build_session

    spark = build_session()
    df = queries[args.query](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
