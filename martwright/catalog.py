"""Job registry. A job is a function that takes a session and a source and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "martwright.plans.stage",
    "martwright.plans.checks",
    "martwright.plans.load",
    "martwright.plans.rebuild",
    "martwright.plans.upkeep",
    "martwright.plans.publish",
    "martwright.plans.tables",
    "martwright.plans.changes",
    "martwright.marts.jobs",
    "martwright.reports.jobs.customers",
    "martwright.reports.jobs.campaigns",
    "martwright.reports.jobs.sales",
    "martwright.reports.jobs.baskets",
    "martwright.reports.jobs.fulfilment",
    "martwright.reports.jobs.geography",
    "martwright.reports.jobs.audits",
    "martwright.reports.jobs.estimates",
    "martwright.streaming.jobs",
    "martwright.models.jobs",
)


def discover_jobs(module_name: str) -> dict[str, Job]:
    """Return a module's public functions whose first parameters are ``spark`` and ``source``."""
    return {
        name: member
        for name, member in vars(import_module(module_name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }


def all_jobs(modules: Sequence[str] = JOB_MODULES) -> dict[str, Job]:
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }
