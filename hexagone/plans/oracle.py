"""DuckDB statements of the results of the queries that SQL can state.

Each ``sql/<query>.sql`` file is a DuckDB statement over the source tables
registered as views under their own names.  The tests run it beside the
Spark job and compare the results.
"""

from importlib import resources


def oracle_sql() -> dict[str, str]:
    folder = resources.files("hexagone.plans") / "sql"
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in sorted(folder.iterdir(), key=lambda f: f.name)
        if f.name.endswith(".sql")
    }
