"""Applying a batch of new raw records to the silver, daily and feature tables.

The same step serves micro-batches of a stream and landing files of a
nightly refresh.  For a batch it

1. takes the ids it touches and re-chooses the earliest copy of each among
   the kept silver row and the new rows (null ids are one id);
2. finds the daily groups whose contributing rows changed — the groups of
   the replaced rows and of the new kept rows — and recomputes exactly those
   groups from silver, so a replaced copy's contribution is withdrawn and a
   group left empty disappears;
3. recomputes the lag and moving-average features of the series whose daily
   rows changed.

Only the touched ids, groups and series are recomputed; the result equals a
full rebuild over all records seen.  What a table and a batch have in common is found by
keys alone and stored first.  It is little where records mostly arrive in order, so the
tables' whole rows can then be looked up without moving them between tasks.  Each table is written as a new version of
the store, and a marker written last names the three versions that belong
together.  Every batch and every read starts from those versions, so a batch that
stopped part way leaves no trace, and replaying it, or one that finished,
ends with the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daycast.operators import aggregate, clean, features
from daycast.sources.store import TableStore

SILVER = "silver_daily_demand"
DAILY = "gold_daily_demand"
GOLD = "gold_daily_features"
#: What a batch changes: the kept row of every id it touches, and the daily groups to recompute.
CHOSEN = "increment_rows"
GROUPS = "increment_groups"
#: Which of its ids and groups the tables already had, and the silver rows of those ids.
KNOWN_IDS = "increment_known_ids"
KNOWN_ROWS = "increment_known_rows"
KNOWN_GROUPS = "increment_known_groups"
KEY = "transaction_id"
GRAIN = ("transaction_date", "product_name", "destination_city")
SERIES = ("product_name", "destination_city")


_COMMITTED = "increment"


def _committed(store: TableStore) -> dict[str, int]:
    """Versions of the tables after the last whole batch; none before the first."""
    text = store.read_marker(_COMMITTED)
    return dict(zip((SILVER, DAILY, GOLD), map(int, text.split(",")), strict=True)) if text else {}


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return left.join(right, cond, how)


def _keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def apply_increment(store: TableStore, batch: DataFrame, silver_columns: Sequence[str] | None = None) -> None:
    """Fold ``batch`` (raw record rows) into silver, daily and gold tables."""
    if silver_columns is not None:
        batch = batch.select(*silver_columns)
    base = _committed(store)
    silver = store.read(SILVER, base[SILVER]) if base else batch.limit(0)
    batch = batch.select(*silver.columns)

    def stored(name: str, df: DataFrame) -> DataFrame:
        return store.read(name, store.overwrite(name, df))

    known_ids = stored(KNOWN_IDS, _null_safe(silver.select(KEY), _keys(batch, [KEY]), [KEY], "left_semi"))
    old_kept = stored(KNOWN_ROWS, _null_safe(silver, known_ids, [KEY], "left_semi"))
    chosen = stored(CHOSEN, clean.dedup_earliest(old_kept.unionByName(batch)))
    rest = _null_safe(silver, known_ids, [KEY], "left_anti")
    silver_version = store.overwrite(SILVER, rest.unionByName(chosen))

    groups = stored(GROUPS, old_kept.select(*GRAIN).unionByName(chosen.select(*GRAIN)).distinct())
    daily = store.read(DAILY, base[DAILY]) if base else aggregate.daily_demand(silver.limit(0))
    known_groups = stored(KNOWN_GROUPS, _null_safe(daily.select(*GRAIN), groups, GRAIN, "left_semi"))
    # Groups that are new have no rows but the chosen ones.
    recomputed = aggregate.daily_demand(_null_safe(rest, known_groups, GRAIN, "left_semi").unionByName(chosen))
    daily_version = store.overwrite(DAILY, _null_safe(daily, known_groups, GRAIN, "left_anti").unionByName(recomputed))
    daily = store.read(DAILY, daily_version)

    series = _keys(groups, SERIES)
    gold = store.read(GOLD, base[GOLD]) if base else features.gold_features(daily.limit(0))
    refreshed = features.gold_features(_null_safe(daily, series, SERIES, "left_semi"))
    gold_version = store.overwrite(GOLD, _null_safe(gold, series, SERIES, "left_anti").unionByName(refreshed))
    store.write_marker(_COMMITTED, f"{silver_version},{daily_version},{gold_version}")


def _current(store: TableStore, name: str) -> DataFrame:
    return store.read(name, _committed(store).get(name))


def silver_fixed(store: TableStore) -> DataFrame:
    return _current(store, SILVER).select(KEY, *clean.DEDUP_ORDER_COLUMNS)


def daily_table(store: TableStore) -> DataFrame:
    return _current(store, DAILY).select(*aggregate.DAILY_COLUMNS)


def gold_table(store: TableStore) -> DataFrame:
    return _current(store, GOLD).select(*features.GOLD_FEATURE_COLUMNS)
