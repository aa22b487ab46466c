"""Every job by name, each a function of (spark, export folder) returning a DataFrame.

Only jobs whose other parameters all have defaults are listed, so each can be
run from the command line with just a folder.
"""

from __future__ import annotations

import inspect

from ledgerflow.plans import (
    activity,
    addresses,
    behaviour,
    cash_out,
    ingest,
    movement,
    network,
    quality,
    reach,
    refresh,
    trace,
    transactions,
    upserts,
    watchlist,
)
from ledgerflow.streaming import queries as streams

_MODULES = [activity, addresses, behaviour, cash_out, ingest, movement, network, quality, reach, refresh, trace,
            transactions, upserts, watchlist, streams]


def _public_jobs() -> dict:
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            if not hasattr(fn, "__code__"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            head = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if head == ["spark", "root"] and rest_optional:
                jobs[name] = fn
    return jobs


JOBS = _public_jobs()
