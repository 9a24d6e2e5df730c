"""Every job by name, for the command-line runner.

``python -m riskfold run NAME --tables DIR --output PATH [--format parquet|csv]``
runs one job over a folder of tables and writes its result;
``python -m riskfold list`` prints the job names.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskfold.plans import (
    hypotheses, ingest, modelling, portfolio, preparation, profiling, rankings, scores)

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Job name -> function of (spark, tables_dir)."""
    modules = [portfolio, profiling, preparation, rankings, hypotheses, scores, modelling, ingest]
    found: dict[str, Job] = {}
    for module in modules:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            if not inspect.isfunction(fn):
                continue
            required = [p.name for p in inspect.signature(fn).parameters.values()
                        if p.default is inspect.Parameter.empty]
            if required == ["spark", "tables_dir"]:
                found[name] = fn
    return found
