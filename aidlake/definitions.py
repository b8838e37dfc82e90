"""Reference SQL definitions of the job results.

Each job that can be expressed in SQL has a file of the same name next to its code. The queries
target DuckDB and favour simplicity over scalability. The tests compare each job's output with
its reference query.
"""

from __future__ import annotations

from importlib import resources


def get_sql_definitions() -> dict[str, str]:
    """Return the reference SQL for each job that has one, keyed by job name."""
    packages = [
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in packages
        for file in package.iterdir()
        if file.name.endswith(".sql")
    }
