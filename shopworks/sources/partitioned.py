"""Tables of which only the changed parts are written anew.

A table is split by month, or by any other short label. Every write adds a
folder with the parts it replaces, and then a small version file that lists the
folders of all parts and the table's schema. Readers follow the latest version
file, so a write that stops halfway, or fails its test, changes nothing for them, and
parts that a batch does not touch keep their files. Files that lack a column
of the schema give nulls there: a new column rewrites no old file.

Folders of earlier versions stay, for readers that still use them;
``superseded`` lists them for whoever clears them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopworks.functions.columns import to_day
from shopworks.sources.files import list_children, modified_at
from shopworks.sources.stages import cut_lineage, temporary_stages

#: Part of rows without a label.
NO_PART = "none"


def month_of(column: str) -> Column:
    """The month of a text date or timestamp as a part label."""
    return F.date_format(to_day(column), "yyyy-MM")


class ConcurrentWriteError(RuntimeError):
    """Another run published a version of the table in the meantime."""


@dataclass
class PartitionedTable:
    """The table at ``path``, split by the text that ``part`` gives for a row: letters, digits and hyphens.

    Without ``part`` the table is one part.
    """

    spark: SparkSession
    path: str
    part: Column | None = None

    def _latest(self) -> str | None:
        names = [n for n in list_children(self.spark, f"{self.path}/_versions") if n.endswith(".json")]
        return f"{self.path}/_versions/{max(names)}" if names else None

    def _version(self) -> dict:
        latest = self._latest()
        if not latest:
            return {"number": 0, "schema": None, "parts": {}}
        return json.loads(self.spark.read.text(latest, wholetext=True).first()[0])

    def exists(self) -> bool:
        return self._latest() is not None

    def published_at(self) -> int:
        """When the latest version was published, in milliseconds since 1970; 0 if there is none."""
        latest = self._latest()
        return modified_at(self.spark, latest) if latest else 0

    def read(self, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The whole table, or only some parts of it; None before the first write."""
        return self._read(self._version(), parts)

    def _read(self, version: dict, parts: Iterable[str] | None = None) -> DataFrame | None:
        if not version["schema"]:
            return None
        schema = StructType.fromJson(version["schema"])
        wanted = version["parts"] if parts is None else [p for p in parts if p in version["parts"]]
        folders = [f"{self.path}/{folder}" for p in wanted for folder in version["parts"][p]]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _label(self) -> Column:
        return F.lit("all") if self.part is None else F.coalesce(self.part, F.lit(NO_PART))

    def labels(self, rows: DataFrame) -> set[str]:
        """The parts that these rows belong to: one value per part reaches the driver."""
        return {r[0] for r in rows.select(self._label()).distinct().collect()}

    def _write(self, rows: DataFrame) -> dict[str, str]:
        run = f"_data/{uuid.uuid4().hex}"
        if self.part is None:
            rows.write.parquet(f"{self.path}/{run}/_part=all")
            return {"all": f"{run}/_part=all"}
        (rows.withColumn("_part", self._label()).hint("rebalance", "_part")
         .write.partitionBy("_part").parquet(f"{self.path}/{run}"))
        return {name.removeprefix("_part="): f"{run}/{name}" for name in list_children(self.spark, f"{self.path}/{run}")
                if name.startswith("_part=")}

    def _publish(self, version: dict) -> None:
        jvm = self.spark.sparkContext._jvm
        name = f"{version['number']:010d}"
        draft = jvm.org.apache.hadoop.fs.Path(f"{self.path}/_versions/{name}-{uuid.uuid4().hex}.draft")
        final = jvm.org.apache.hadoop.fs.Path(f"{self.path}/_versions/{name}.json")
        fs = final.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        out = fs.create(draft, False)
        out.write(json.dumps(version).encode())
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise ConcurrentWriteError(f"{self.path} has a version {name} already")

    def replace(self, rows: DataFrame, parts: Iterable[str] | None = None,
                accept: Callable[[DataFrame | None, DataFrame], bool] | None = None) -> DataFrame:
        """Put ``rows`` in the place of these parts, or of the whole table, and return the table.

        Rows of parts that are not replaced are added to them.

        ``accept`` sees the old and the new rows before they are published; if
        it returns False, the table stays as it is.
        """
        old = self._version()
        kept = {} if parts is None else {p: f for p, f in old["parts"].items() if p not in set(parts)}
        written = {p: [folder] for p, folder in self._write(rows).items()}
        new = {"number": old["number"] + 1, "schema": rows.schema.jsonValue(),
               "parts": kept | {p: kept.get(p, []) + folders for p, folders in written.items()}}
        if accept and not accept(self._read(old, parts), self._read(new | {"parts": written})):
            return self._read(old)
        self._publish(new)
        return self._read(new)

    def append(self, rows: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Add rows. The table gets the columns of ``schema``; by default its own and then new ones of ``rows``."""
        old = self._version()
        if schema is None:
            known = StructType.fromJson(old["schema"]) if old["schema"] else StructType()
            schema = StructType(known.fields + [f for f in rows.schema.fields if f.name not in known.names])
        parts = dict(old["parts"])
        for part, folder in self._write(rows).items():
            parts[part] = [*parts.get(part, []), folder]
        new = {"number": old["number"] + 1, "schema": schema.jsonValue(), "parts": parts}
        self._publish(new)
        return self._read(new)

    def replace_keys(self, batch: DataFrame, keys: Sequence[str],
                     accept: Callable[[DataFrame | None, DataFrame], bool] | None = None) -> DataFrame:
        """Put the batch's rows in the place of all rows that share a key with it, and return the table.

        Only parts that hold such rows, before or after, are read whole and
        written; of the others just the keys are read. Rows whose key is NULL
        replace nothing. A batch without changes writes nothing.
        """
        with temporary_stages(self.spark):
            batch = cut_lineage(batch, "batch")
            version = self._version()
            table = self._read(version)
            if table is None:
                return self.replace(batch, accept=accept)
            present = batch.select(*keys).dropna().distinct()
            hit = table.join(present, list(keys), "left_semi")
            touched = self.labels(hit) | self.labels(batch)
            if not touched:
                return table
            kept = self._read(version, touched).join(present, list(keys), "left_anti")
            return self.replace(kept.select(*table.columns).unionByName(batch.select(*table.columns)), touched, accept)

    def superseded(self) -> list[str]:
        """Folders below ``path`` that the latest version no longer reads."""
        used = {folder for folders in self._version()["parts"].values() for folder in folders}
        runs = list_children(self.spark, f"{self.path}/_data")
        return [f"_data/{run}/{name}" for run in runs for name in list_children(self.spark, f"{self.path}/_data/{run}")
                if name.startswith("_part=") and f"_data/{run}/{name}" not in used]


def changed_rows(table: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Those of ``rows`` that the table does not hold exactly so."""
    return rows if table is None else rows.exceptAll(table.select(*rows.columns))
