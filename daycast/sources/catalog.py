"""Names in Spark's catalog for the tables of a store.

A name is a view over the newest committed version of its table.  Publishing again
points it to the version committed since, in one step, so a reader sees either the
old rows or the new ones and never both.
"""

from __future__ import annotations

from collections.abc import Mapping

from daycast.sources.store import TableStore


def _quoted(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def publish_names(store: TableStore, names: Mapping[str, str]) -> None:
    """Make tables readable as ``schema.table``; ``names`` gives the store's table for each such name.

    Missing schemas are created.  A name that already stands for a real table, not a view, is left alone and raises.
    Names last as long as the session's catalog does.
    """
    for name, table in names.items():
        schema, view = name.split(".")
        version = store.current_version(table)
        if version is None:
            raise KeyError(f"table {table!r} does not exist in {store.root}")
        path = store.version_path(table, version)
        store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(schema)}")
        store.spark.sql(f"CREATE OR REPLACE VIEW {_quoted(schema)}.{_quoted(view)} AS SELECT * FROM parquet.{_quoted(path)}")
