"""Run one job from the command line.

    python -m fieldstats <job> <data_dir> [--param KEY=VALUE ...]
                         [--output PATH] [--show N] [--master URL]

``--param`` passes a job option; VALUE is read as JSON when it parses
(``crops='["Wheat"]'``, ``fallback=true``) and as text otherwise
(``kafka_servers=broker:9092``).

The job's result is shown (``--show``, default 20 rows) or written as
Parquet to ``--output``. Jobs that persist data use the session's shared
folder (``spark.checkpoint.dir``), which the cluster configuration names.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from fieldstats.plans import (
    advice, analytics, dashboard, effects, enrich, model, overview, preparation, quality, refresh, reports, summary, uploads,
)
from fieldstats.session import build_session
from fieldstats.streaming import jobs as streams

_MODULES = (reports, dashboard, overview, analytics, effects, quality, preparation, uploads, model, advice, enrich, summary, refresh, streams)


def _is_job(module, name: str, value) -> bool:
    if name.startswith("_") or not inspect.isfunction(value) or value.__module__ != module.__name__:
        return False
    params = list(inspect.signature(value).parameters)
    return params[:2] == ["spark", "data_dir"]


def job_names() -> list[str]:
    return sorted({n for m in _MODULES for n, v in vars(m).items() if _is_job(m, n, v)})


def find_job(name: str):
    for module in _MODULES:
        fn = vars(module).get(name)
        if _is_job(module, name, fn):
            return fn
    raise SystemExit(f"unknown job {name!r}; choose from: {', '.join(job_names())}")


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        key, sep, raw = pair.partition("=")
        if not sep or not key:
            raise SystemExit(f"--param needs KEY=VALUE, got {pair!r}")
        try:
            params[key] = json.loads(raw)
        except json.JSONDecodeError:
            params[key] = raw
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldstats", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. avg_yield_by_crop")
    parser.add_argument("data_dir", help="folder holding the tables as Parquet datasets")
    parser.add_argument("--param", action="append", default=[], help="job option KEY=VALUE (repeatable)")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master) if args.master else build_session()
    result = job(spark, args.data_dir, **parse_params(args.param))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
