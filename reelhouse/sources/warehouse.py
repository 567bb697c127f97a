"""The four warehouse tables as Parquet catalog tables under one root folder.

Every load writes its tables into a folder of its own.  One journal row names
the folder once all tables are complete, and from then on the tables read from
there.  So a failed load leaves the old rows readable, all tables change
together, and earlier loads can be read or made current again until they are
freed.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.sources import storage
from reelhouse.sources.commit_log import read_if_stored
from reelhouse.sources.tables import conform

# Load order of the full refresh.
LOAD_ORDER = ["genres", "movies", "movie_genres", "ratings"]

# A load is started, then loaded, and later perhaps moved, restored or freed.
# Of these, a move leaves open whether the last load has been finished.
LOAD_EVENTS = ("started", "loaded", "restored", "freed")
JOURNAL = "at long, load_no long, event string, run_id long, budget long, folder string, tables array<string>"

REFUSED = "source string, reason string, line string, file string, userId long"


class Warehouse:
    """Creates, loads and reads the warehouse tables.  It assumes one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        tables: dict[str, T.StructType] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "reelhouse_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self.tables = dict(tables or schemas.WAREHOUSE_TABLES)
        self._rows: list[Row] | None = None

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    # --- journal: two short rows for each load ---

    @property
    def journal(self) -> list[Row]:
        if self._rows is None:
            self._rows = sorted(read_if_stored(self.spark, f"{self.root}/_journal", T.StructType.fromDDL(JOURNAL)).collect())
        return self._rows

    def record(self, load_no: int, event: str, run_id: int | None = None, budget: int | None = None,
               folder: str | None = None, tables: list[str] | None = None) -> None:
        earlier = self.journal
        row = self.spark.createDataFrame([(time.time_ns(), load_no, event, run_id, budget, folder, tables)], JOURNAL).coalesce(1)
        row.write.mode("append").parquet(f"{self.root}/_journal")
        self._rows = [*earlier, row.first()]

    def next_load(self) -> int:
        return max((r["load_no"] for r in self.journal), default=0) + 1

    def open_load(self) -> Row | None:
        """The journal row of the last load, if that was started and not finished."""
        last = next((r for r in reversed(self.journal) if r["event"] in LOAD_EVENTS), None)
        return last if last is not None and last["event"] == "started" else None

    def _homes(self) -> dict[int, Row]:
        """By number, the journal row that names where a finished load lies now."""
        return {r["load_no"]: r for r in self.journal if r["event"] in ("loaded", "moved")}

    def kept_loads(self) -> dict[int, Row]:
        """By number, the finished loads that have not been freed."""
        freed = {r["load_no"] for r in self.journal if r["event"] == "freed"}
        return {load_no: r for load_no, r in self._homes().items() if load_no not in freed}

    def _folders(self) -> dict[str, str]:
        """The folder that each table reads from."""
        homes = self._homes()
        return {t: homes[r["load_no"]]["folder"] for r in self.journal if r["event"] in ("loaded", "restored") for t in r["tables"]}

    # --- tables ---

    def _point(self, tables: list[str], folder: str) -> None:
        for table in tables:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}/{table}'")
            self.spark.catalog.refreshTable(self.name(table))

    def ensure_tables(self) -> None:
        """Create the database and every table if absent; existing data stays."""
        folders = self._folders()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_database'")
        for table, schema in self.tables.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schemas.ddl(schema)}) "
                f"USING parquet LOCATION '{folders.get(table, f'{self.root}/first')}/{table}'"
            )
            if table in folders:
                self._point([table], folders[table])

    def load(self, tables: dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]], load_no: int | None = None,
             on_written: Callable[[str], None] | None = None) -> None:
        """Replace the contents of some tables together (columns bound by name).

        Each table is given as a function.  It can call its argument with the
        name of an earlier table of this load to read that as written.
        """
        folder = storage.new_folder(self.root, "load")
        written = lambda name: self.spark.read.schema(self.tables[name]).parquet(f"{folder}/{name}")
        for table, build in tables.items():
            conform(build(written), self.tables[table]).write.mode("errorifexists").parquet(f"{folder}/{table}")
            if on_written is not None:
                on_written(table)
        self.record(load_no or self.next_load(), "loaded", folder=folder, tables=list(tables))
        self._point(list(tables), folder)

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the contents of one table by ``df``."""
        self.load({table: lambda written: df})

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows to ``table``."""
        if table not in self._folders():
            return self.replace(table, df)
        conform(df, self.tables[table]).write.insertInto(self.name(table), overwrite=False)
        self.spark.catalog.refreshTable(self.name(table))

    def restore(self, load_no: int) -> None:
        """Let the tables of an earlier load that is still kept be the current ones again."""
        load = self.kept_loads()[load_no]
        self.record(load_no, "restored", folder=load["folder"], tables=load["tables"])
        self._point(load["tables"], load["folder"])

    def rewrite(self, load_no: int, table: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Write a kept load to a new folder with one table changed.  The old folder is no longer read, but not removed."""
        load, folder = self.kept_loads()[load_no], storage.new_folder(self.root, "load")
        for name in load["tables"]:
            rows = self.table(name, load_no)
            (change(rows) if name == table else rows).write.mode("errorifexists").parquet(f"{folder}/{name}")
        self.record(load_no, "moved", folder=folder, tables=load["tables"])
        self._point([name for name, home in self._folders().items() if home == folder], folder)

    def clear_unread(self) -> list[str]:
        """Remove what no load reads any more: moved loads, and what stopped loads have left.

        As in ``free_loads``, folders of earlier processes are returned instead.
        """
        read = {r["folder"] for r in self.kept_loads().values()} | set(self._folders().values()) | set(self.refused_folders())
        left = []
        for folder in storage.folders(self.spark, self.root, "load", "parsed", "refused"):
            if folder in read:
                continue
            if storage.made_here(folder):
                storage.remove(self.spark, folder)
            else:
                left.append(folder)
        return left

    # --- refused input lines ---

    def refused_folders(self) -> list[str]:
        """Where the lines that loads have refused lie."""
        folders: list[str] = []
        for r in self.journal:
            if r["event"] == "refused":
                folders.append(r["folder"])
            elif r["event"] == "refused anew":
                folders = [r["folder"]]
        return folders

    def keep_refused(self, lines: DataFrame, instead: bool = False) -> None:
        """Store refused lines, beside or instead of the earlier ones."""
        folder = storage.new_folder(self.root, "refused")
        lines.write.mode("errorifexists").parquet(folder)
        self.record(0, "refused anew" if instead else "refused", folder=folder)

    def refused(self) -> DataFrame:
        """All refused lines with source, reason, text and file, and the rater if the line names one."""
        folders = self.refused_folders()
        return self.spark.read.schema(REFUSED).parquet(*folders) if folders else self.spark.createDataFrame([], REFUSED)

    def free_loads(self, keep: int) -> list[str]:
        """Remove the tables of all loads but the newest ``keep`` and those in use.

        Only folders that this process has written are removed.  Those of
        earlier processes are returned, for their owner to remove.
        """
        if keep < 1:
            raise ValueError("keep at least one load")
        kept, used, left = self.kept_loads(), set(self._folders().values()), []
        for load_no in sorted(kept)[:-keep]:
            folder = kept[load_no]["folder"]
            if folder in used:
                continue
            if not storage.made_here(folder):
                left.append(folder)
                continue
            self.record(load_no, "freed")
            storage.remove(self.spark, folder)
        return left

    def table(self, table: str, load_no: int | None = None) -> DataFrame:
        """A table as it is now, or as an earlier load that is still kept left it."""
        if load_no is None:
            return self.spark.table(self.name(table))
        return self.spark.read.schema(self.tables[table]).parquet(f"{self.kept_loads()[load_no]['folder']}/{table}")

    def query(self, text: str) -> DataFrame:
        """Run SQL over the stored tables, each visible under its plain name."""
        for name in self.tables:
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(text)

    def row_counts(self, load_no: int | None = None) -> DataFrame:
        """One row per table: table_name and row_count."""
        parts = [
            self.table(t, load_no).groupBy().count().selectExpr(f"'{t}' AS table_name", "count AS row_count")
            for t in self.tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
