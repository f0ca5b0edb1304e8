"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slidewise.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the shared checkpoint folder and returns it as read
    back: later steps start from files that outlive any executor."""
    path = shared_dir(df.sparkSession, "llm", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores behind it as it takes to differ from all columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out
