"""Registry of runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast.plans import (
    account_analysis,
    audits,
    cleaning,
    features,
    ingestion,
    integration,
    models,
    reporting,
    study,
    summaries,
    training_sets,
)
from holdfast.streaming import history, usage

_JOB_MODULES = (
    ingestion,
    cleaning,
    audits,
    reporting,
    summaries,
    integration,
    account_analysis,
    features,
    training_sets,
    models,
    study,
    usage,
    history,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``source``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }
