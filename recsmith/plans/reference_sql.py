"""DuckDB statements that state what a job returns, one ``.sql`` file per job in ``sql/``.

Each statement reads the lake tables as views named after them (``ratings``, ``movies``,
...). Tests run a job in Spark and the statement in DuckDB over the same Parquet files and
compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The statement for one job."""
    return resources.files("recsmith.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    """Every statement, keyed by job name."""
    folder = resources.files("recsmith.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
