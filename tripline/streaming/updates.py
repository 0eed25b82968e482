"""Results of streaming jobs whose every batch brings new values for some keys.

Each batch writes its updates to a folder of its own, so replaying it
replaces what it wrote.  After some batches, all updates so far are folded into
one snapshot.  Readers take the newest snapshot and the few batches after it,
so reading costs no more after years than after days.  Batches and snapshots
up to the newest snapshot are not read again; storage rules may expire them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripline.sources.files import join_path, path_exists

BATCH, SNAPSHOT = "batch=", "upto="
#: A snapshot is written when this many batches have none.
FOLD_AFTER = 32


class UpdateLog:
    """Updates under ``root``, with rows of ``schema``.

    ``fold`` merges the rows of each key into one of the same columns.  It must
    give the same result whether rows are folded once or in steps.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, fold: Callable[[DataFrame], DataFrame], fold_after: int = FOLD_AFTER):
        self.spark, self.root, self.schema, self.fold, self.fold_after = spark, root, schema, fold, fold_after
        self.snapshots = join_path(root, "_snapshots")

    def _ids(self, folder: str, prefix: str) -> list[int]:
        if not path_exists(self.spark, folder):
            return []
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = [status.getPath().getName() for status in found]
        return sorted(int(n.removeprefix(prefix)) for n in names if n.startswith(prefix))

    def next_id(self) -> int:
        """A batch id after all others, for writers that have none of their own."""
        return max([-1, *self._ids(self.root, BATCH), *self._ids(self.snapshots, SNAPSHOT)]) + 1

    def _parts(self, end: int | None = None) -> tuple[list[str], int]:
        """Folders that hold the current values, or those before the batch ``end``; and how many batches are among them."""
        folded = -1
        for n in reversed(self._ids(self.snapshots, SNAPSHOT)):
            if (end is None or n < end) and path_exists(self.spark, join_path(self.snapshots, f"{SNAPSHOT}{n}/_SUCCESS")):
                folded = n
                break
        batches = [n for n in self._ids(self.root, BATCH) if n > folded and (end is None or n < end)]
        snapshot = [join_path(self.snapshots, f"{SNAPSHOT}{folded}")] if folded >= 0 else []
        return snapshot + [join_path(self.root, f"{BATCH}{n}") for n in batches], len(batches)

    def _read(self, parts: list[str]) -> DataFrame:
        return self.fold(self.spark.read.schema(self.schema).parquet(*parts) if parts else self.spark.createDataFrame([], self.schema))

    def write(self, updates: DataFrame, batch_id: int) -> None:
        """Keep the updates of one batch, and fold if it is time to."""
        here = join_path(self.root, f"{BATCH}{int(batch_id)}")
        updates.write.mode("overwrite").parquet(here)
        earlier, batches = self._parts(int(batch_id))
        if batches + 1 >= self.fold_after:
            self._read([*earlier, here]).write.mode("overwrite").parquet(join_path(self.snapshots, f"{SNAPSHOT}{int(batch_id)}"))

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self._read(self._parts()[0])
