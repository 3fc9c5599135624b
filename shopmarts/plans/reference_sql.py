"""Reference SQL kept beside the jobs: an independent statement of what each job returns.

Each ``<job>.sql`` file in this folder is plain SQL (DuckDB dialect) over the
source tables registered as views under their own names. Tests run it and the
Spark job on the same data and compare the results row for row.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(__package__)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
