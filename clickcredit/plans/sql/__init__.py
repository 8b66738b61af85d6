"""DuckDB statements that state what a job returns, over views named after the tables.

They are independent restatements used by the tests: the as-of join, for
instance, is written as a join, a maximum and a join back.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Every job that has a statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
