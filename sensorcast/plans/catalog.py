"""Every job by name, for the command line and the tests."""

from __future__ import annotations

import inspect
from importlib import resources

from sensorcast.plans import forecast, profiles, readings, store, streams


def _is_job(function, module) -> bool:
    """Whether a module's own public function needs a session and a data folder, and nothing else."""
    own = inspect.isfunction(function) and function.__module__ == module.__name__ and not function.__name__.startswith("_")
    return own and [p.name for p in inspect.signature(function).parameters.values() if p.default is p.empty] == ["spark", "data_dir"]


JOBS = {name: f for module in (readings, store, profiles, forecast, streams) for name, f in vars(module).items() if _is_job(f, module)}


def reference_sql_names() -> set[str]:
    folder = resources.files("sensorcast.plans").joinpath("sql")
    return {p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")}


WITH_REFERENCE_SQL = reference_sql_names() & set(JOBS)
