"""Independent SQL statements of what the queries return, for DuckDB.

Each ``<name>.sql`` file is one query over the project tables registered as
views under their own names. ``{report_base}`` inside a file stands for the
report with its exact ``volatile`` column (``report_base.sql``). The tests
run each statement in DuckDB and compare the result with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Map of query name to a DuckDB statement."""
    base = _read("report_base")
    out = {}
    for entry in sorted(resources.files(__package__).iterdir()):
        name = entry.name
        if not name.endswith(".sql") or name == "report_base.sql":
            continue
        out[name[:-4]] = entry.read_text().replace("{report_base}", base)
    return out
