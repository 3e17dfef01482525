"""Tables that can be replaced while others read them, also by a job that reads them itself.

New rows go to a fresh folder.  A small file then names the folders that make up the new version,
together with what the job needs to know to go on, such as the last change that it applied.  This
file appears under its name at once or not at all, so readers and restarted jobs see the old version
or the new one, never a mixture.  Older versions stay readable; clean them up with the folder's own
retention.  One job at a time may write to a table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


class VersionedTable:
    """The table under ``path``, in any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _place(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def _names(self, path: str) -> list[str]:
        files, place = self._place(path)
        return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []

    def _latest(self) -> tuple[int, dict]:
        found = [n for n in self._names(f"{self.path}/versions") if n.endswith(".json") and not n.startswith(".")]
        if not found:
            return 0, {"parts": {}, "state": {}, "schema": None}
        files, place = self._place(f"{self.path}/versions/{found[-1]}")
        stream = files.open(place)
        try:
            return int(found[-1].split(".")[0]), json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    @property
    def version(self) -> int:
        """Number of the current version; 0 before the first."""
        return self._latest()[0]

    @property
    def state(self) -> dict:
        """What the last replacement recorded."""
        return self._latest()[1]["state"]

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The current version, or only some of its ``parts``; later replacements don't change the result."""
        _, current = self._latest()
        if current["schema"] is None:
            raise ValueError(f"{self.path} has no version yet")
        schema = StructType.fromJson(current["schema"])
        folders = [f for part, f in current["parts"].items() if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, df: DataFrame, state: dict, by: str | None = None) -> int:
        """Make ``df`` the next version and record ``state``; returns the version's number.

        With ``by``, a text column, only the parts of the table whose values occur in ``df`` are
        replaced, each as a whole, and the others stay.
        """
        number, current = self._latest()
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        if by:
            # Numbers name the folders, so that values need no escaping.
            values = sorted(r[0] for r in df.select(by).distinct().collect())  # one per part
            place = F.array_position(F.array(*map(F.lit, values)).cast("array<string>"), F.col(by))
            df.withColumn("_part", place).write.partitionBy("_part").parquet(folder)
            parts = current["parts"] | {v: f"{folder}/_part={i}" for i, v in enumerate(values, 1)}
        else:
            df.write.parquet(folder)
            parts = {"": folder}
        self._commit(number + 1, {"parts": parts, "state": state, "schema": df.schema.jsonValue()})
        return number + 1

    def _commit(self, number: int, content: dict) -> None:
        files, draft = self._place(f"{self.path}/versions/.{uuid.uuid4().hex}")
        _, final = self._place(f"{self.path}/versions/{number:010d}.json")
        out = files.create(draft, False)
        out.writeBytes(json.dumps(content))
        out.close()
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"version {number} of {self.path} was written by another job")
