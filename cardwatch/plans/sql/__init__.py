"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each file is named for what it computes and reads the tables as views named
after them (``card_tx``, ``card_tx_new``, ``landed_files``, ``tx_messages``,
``scorer_replies``).  The test suite runs them in DuckDB and compares the
Spark jobs' results with theirs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
