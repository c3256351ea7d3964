"""Registry of built-in jobs, looked up by name from the CLI and schedulers."""

from collections.abc import Callable
from importlib import import_module
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
SomeJob = TypeVar("SomeJob", bound=Job)

JOB_MODULES = (
    "tillhouse.plans.loads",
    "tillhouse.plans.catch_up",
    "tillhouse.plans.views",
    "tillhouse.plans.refreshes",
    "tillhouse.plans.menu",
    "tillhouse.plans.documents",
    "tillhouse.plans.maintenance",
    "tillhouse.plans.time_travel",
    "tillhouse.plans.copies",
    "tillhouse.plans.audits",
    "tillhouse.plans.key_audits",
    "tillhouse.plans.cleaning",
    "tillhouse.plans.sales",
    "tillhouse.plans.baskets",
    "tillhouse.plans.trends",
    "tillhouse.plans.loyalty",
    "tillhouse.plans.estimates",
    "tillhouse.plans.learning",
    "tillhouse.streaming.jobs",
)

_jobs_by_module: dict[str, list[Job]] = {}


def job(function: SomeJob) -> SomeJob:
    """Register a function that takes a session and a source as a job, and return it unchanged."""
    _jobs_by_module.setdefault(function.__module__, []).append(function)
    return function


def get_all_jobs() -> dict[str, Job]:
    """Return all registered jobs by name, in ``JOB_MODULES`` order."""
    for module in JOB_MODULES:
        import_module(module)
    return {
        func.__name__: func
        for module in JOB_MODULES
        for func in _jobs_by_module[module]
    }
