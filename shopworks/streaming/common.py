"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopworks.sources.sinks import list_children, remove_path, table_exists


def committed_versions(spark: SparkSession, path: str, prefix: str = "v=") -> list[int]:
    """Version numbers of the complete ``<prefix><n>`` folders under ``path``."""
    out = []
    for name in list_children(spark, path):
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            if table_exists(spark, f"{path}/{name}"):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def drop_superseded(spark: SparkSession, path: str, written: list[int]) -> None:
    """Remove all but the last two of the versions under ``path`` that this run has ``written``."""
    while len(written) > 2:
        remove_path(spark, f"{path}/v={written.pop(0)}")


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
