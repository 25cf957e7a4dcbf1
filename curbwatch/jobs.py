"""Registry of the batch and bounded streaming jobs by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbwatch.plans import alerts, analytics, distribution, geo, lake, streams, telemetry, tickets

MODULES = [telemetry, alerts, lake, tickets, geo, distribution, analytics, streams]

# Helpers of the plan modules that are building blocks rather than jobs.
NOT_JOBS = {"records", "parsed", "envelopes", "alert_rows", "dismissals", "curated", "raw_tickets",
            "backfill_rows", "points", "clipped", "projected", "pixels", "weights", "message_log",
            "log_stream", "write_backfill", "append_observations", "read_positions", "delivered"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every plan function taking (spark, table_folder), by name."""
    import inspect
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or name in NOT_JOBS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found
