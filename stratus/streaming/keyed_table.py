"""Tables on plain storage that batches update in place, by key.

Rows are dealt to parts by their column ``part``, which must follow from the
key. A batch reads the parts that its rows fall in and writes them anew, in a
folder of its own; all other parts stay as they are. A small log file, written
last and in one step, then says which folders hold each part. So readers see
whole batches only, and a batch that is already in the log changes nothing when
it is repeated after a restart.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """A table at ``path`` with the columns ``schema``, updated by one stream.

    ``part`` is a string column of the schema and may hold letters, digits and
    hyphens. The table belongs to the stream's checkpoint: batches are known by
    their number. Folders that a later batch replaces are removed once the next
    one is done, if this object made them; what earlier runs left stays.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self._path, self._schema = spark, path.rstrip("/"), schema
        self._made: set[str] = set()
        self._replaced: list[str] = []
        self._jvm = spark.sparkContext._jvm
        self._fs = self._file(self._path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _log(self, batch_id: int) -> str:
        return f"{self._path}/log/{batch_id}.json"

    def _state(self, batch_id: int | None = None) -> dict[str, list[str]] | None:
        """The folders of every part after a batch, by default the last one; None if there is none."""
        if batch_id is None:
            folder = self._file(f"{self._path}/log")
            names = [f.getPath().getName() for f in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
            done = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
            return self._state(max(done)) if done else None
        if not self._fs.exists(self._file(self._log(batch_id))):
            return None
        stream = self._fs.open(self._file(self._log(batch_id)))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, batch_id: int, before: dict[str, list[str]], written: dict[str, list[str]]) -> None:
        draft = self._file(f"{self._path}/log/{uuid.uuid4().hex}.draft")
        out = self._fs.create(draft, False)
        out.write(json.dumps(before | written).encode())
        out.close()
        if not self._fs.rename(draft, self._file(self._log(batch_id))):
            raise RuntimeError(f"another run has already written batch {batch_id} of {self._path}")
        for old in self._replaced:
            self._fs.delete(self._file(old), True)
        self._made |= {self._log(batch_id), *(folders[-1] for folders in written.values())}
        self._replaced = [f for p in written for f in before.get(p, ()) if f in self._made and f not in written[p]]
        if self._log(batch_id - 1) in self._made:
            self._replaced.append(self._log(batch_id - 1))

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of the table, or of some of its parts."""
        state = self._state() or {}
        folders = [f for p in (state if parts is None else parts) for f in state.get(p, ())]
        if not folders:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def parts(self, since: str = "") -> list[str]:
        """All parts, or those whose names don't sort before ``since``."""
        return [p for p in self._state() or {} if p >= since]

    def parts_of(self, batch_id: int) -> list[str]:
        """The parts that a batch has written."""
        return [p for p, folders in (self._state(batch_id) or {}).items() if f"/data/{batch_id}-" in folders[-1]]

    def replace(self, rows: DataFrame, parts: list[str], batch_id: int, keep: bool = False) -> None:
        """Let ``rows`` be all that ``parts`` hold, unless the batch is done already.

        With ``keep``, they are added to what the parts hold. Each of the parts
        must have a row.
        """
        if self._state(batch_id) is not None:
            return
        before = self._state(batch_id - 1)
        if before is None:
            before = self._state() or {}
        folder = f"{self._path}/data/{batch_id}-{uuid.uuid4().hex[:12]}"
        if parts:
            rows.withColumn("_part", F.col("part")).repartition("part").write.partitionBy("_part").parquet(folder)
        self._commit(batch_id, before, {p: [*(before.get(p, ()) if keep else ()), f"{folder}/_part={p}"] for p in parts})

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add rows that no later one replaces."""
        if self._state(batch_id) is None:
            new = rows.persist()
            self.replace(new, [r[0] for r in new.select("part").distinct().collect()], batch_id, keep=True)
            new.unpersist()

    def merge(self, batch: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Add the rows of a batch and return the parts that it touches.

        ``combine`` takes the old and new rows of these parts and returns what
        the table shall hold of them: of each key, at least one row.
        """
        if self._state(batch_id) is None:
            columns = self._spark.createDataFrame([], self._schema).columns
            new = batch.select(*columns).persist()
            parts = [r[0] for r in new.select("part").distinct().collect()]
            self.replace(combine(self.read(parts).unionByName(new)), parts, batch_id)
            new.unpersist()
        return self.parts_of(batch_id)
