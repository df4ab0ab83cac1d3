"""SQL stating what jobs return, for DuckDB over the same tables.

Each job with expected SQL has a ``sql/<job>.sql`` file holding its final
SELECT; ``sql/_common.sql`` holds the shared table expressions (line parsing,
keys, the availability and reservation tables) that the files build on.  The
queries run on DuckDB with the input tables registered as views under their
own names, so they check the Spark jobs with an independent engine.
"""

from __future__ import annotations

from importlib import resources

_COMMON = "_common.sql"


def _sql_dir():
    return resources.files("lodgeflow.plans").joinpath("sql")


def expected_sql() -> dict[str, str]:
    """Job name to a complete DuckDB query."""
    folder = _sql_dir()
    common = folder.joinpath(_COMMON).read_text()
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql") and entry.name != _COMMON:
            out[entry.name[:-4]] = "WITH\n" + common + "\n" + entry.read_text()
    return out
