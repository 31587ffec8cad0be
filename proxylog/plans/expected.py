"""Expected SQL for the jobs, as independent checks of their results.

Each ``<job>.sql`` beside the operators states a job's result in plain SQL
over views named after the tables (``access_log``, ``log_lines``,
``log_summary``, ``events``).  They are written the straightforward way, with
joins where the jobs fuse aggregates, so that the two do not share a mistake.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name to expected SQL, for every job that has one."""
    found = {}
    for package in ("proxylog.operators.sql",):
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text()
    return found
