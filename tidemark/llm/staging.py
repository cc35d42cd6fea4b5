"""Reliable lineage cuts for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_work_dir


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    The copy outlives the executors that made it. It is read with the frame's
    own schema, so an empty frame comes back empty instead of failing.
    """
    path = new_work_dir(df.sparkSession, f"corpus/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` with underscores added until no column of ``df`` has them."""
    taken, free = {column.lower() for column in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free
