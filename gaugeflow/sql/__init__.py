"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<name>.sql`` file is the final SELECT of one job with its default
parameters; ``common.sql`` holds the shared steps (subscription match, payload
rules, last write wins, the merged store) written independently of the Spark
code: per-level list comparison instead of shape sets, list functions instead
of regular-expression rules, window ranking instead of ``max_by``, and a
``range()`` of bucket starts joined with BETWEEN instead of computed bucket
numbers.  The tests run them over the same tables with DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "common.sql")


def reference_sql(name: str) -> str:
    """A complete query: the shared steps followed by the job's own SELECT."""
    return _text("common").rstrip().rstrip(",") + "\n" + _text(name)
