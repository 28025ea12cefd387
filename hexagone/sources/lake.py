"""Versioned tables with an atomic switch to the newest good version.

Plain Parquet has no transactions, so a table is never rewritten in place.
Each write goes to a new version folder; a version becomes visible only when
a small pointer row naming it is committed, after the data is complete.  A
run that stops half-way leaves only an unreferenced folder, and readers keep
seeing the previous version.  Nothing is deleted.

A table is published whole or in parts named ``number/parts``.  Parts change one by one;
a version that divides the table in another way, or not at all, replaces what was before it.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexagone.sources.storage import run_id as new_run_id


def _division(part: str | None) -> str | None:
    """Into how many parts a table is divided, from the name of one."""
    return part and part.rsplit("/", 1)[1]


class Lake:
    """Tables under ``root``: ``root/<table>/v=<run>`` plus ``root/_pointers``."""

    _POINTERS = "table_name string, part string, path string, run string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._ready = False

    def pointers(self) -> DataFrame:
        """All pointer rows.  The folder is created empty on first use
        (an ``ignore``-mode write), so reading never meets a missing path."""
        if not self._ready:
            empty = self.spark.createDataFrame([], self._POINTERS)
            empty.coalesce(1).write.mode("ignore").parquet(f"{self.root}/_pointers/run=0-empty")
            self._ready = True
        return self.spark.read.schema(self._POINTERS).parquet(f"{self.root}/_pointers")

    def version_path(self, name: str, run: str) -> str:
        return f"{self.root}/{name}/v={run}"

    def write_version(self, name: str, df: DataFrame, run: str, partition_by=None, sort_by=None) -> str:
        """Write ``df`` as a new, not yet visible, version of ``name``."""
        path = self.version_path(name, run)
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write_counted(self, name: str, df: DataFrame, run: str, partition_by=None, sort_by=None):
        """Write a new version and return ``(path, rows written)``.

        The count is observed while the rows are written, so it costs no
        second pass over the data.
        """
        seen = Observation()
        path = self.write_version(name, df.observe(seen, F.count(F.lit(1)).alias("n")), run,
                                  partition_by=partition_by, sort_by=sort_by)
        return path, int(seen.get["n"])

    def publish(self, run: str, paths: dict) -> None:
        """Make the given versions current, all at once (one committed write).

        ``paths`` maps each table to its path, or to the paths of the parts that change.
        """
        rows = [(name, part, path, run) for name, paths_of in sorted(paths.items())
                for part, path in (paths_of.items() if isinstance(paths_of, dict) else [(None, paths_of)])]
        if not rows:
            return
        pointers = self.spark.createDataFrame(rows, self._POINTERS)
        pointers.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_pointers/run={run}")

    def _current(self) -> dict[str, dict[str | None, str]]:
        """Paths of each table's current parts; a table stored whole has the one part None."""
        newest = Window.partitionBy("table_name", "part").orderBy(F.desc("run"))
        latest = self.pointers().withColumn("_r", F.row_number().over(newest)).where("_r = 1")
        rows = latest.select("table_name", "part", "path", "run").collect()
        whole = {r["table_name"]: r["run"] for r in rows if r["part"] is None}
        current: dict[str, dict[str | None, str]] = {}
        for r in sorted(rows, key=lambda r: r["run"]):
            if r["run"] < whole.get(r["table_name"], ""):
                continue
            parts = current.setdefault(r["table_name"], {})
            if any(_division(part) != _division(r["part"]) for part in parts):
                parts.clear()
            parts[r["part"]] = r["path"]
        return current

    def current_paths(self) -> dict[str, str]:
        """Newest published path of each table that is stored whole."""
        return {name: parts[None] for name, parts in self._current().items() if None in parts}

    def parts(self, name: str) -> dict[str | None, str]:
        """Paths of a table's current parts; none if it was never published."""
        return self._current().get(name, {})

    def read(self, paths) -> DataFrame:
        return self.spark.read.parquet(*paths)

    def table(self, name: str) -> DataFrame:
        parts = self.parts(name)
        if not parts:
            raise KeyError(f"table {name!r} has no published version under {self.root}")
        return self.read(parts.values())

    @staticmethod
    def new_run() -> str:
        return new_run_id()
