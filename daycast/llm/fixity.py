"""Fixity audit of archive files kept in two places, by Merkle trees.

Records are hashed where they lie; hashes of ordered offset ranges of a file combine into
nodes, and nodes into wider ones up to one root for each file.  Equal roots settle a
file with one comparison.  Below unequal roots only the branches that differ are
followed, down to the records that are damaged, missing or surplus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.llm.tables import stored

#: Bytes of a file that one lowest node covers, and children of every wider node.
RANGE_BYTES = 1 << 18
FAN_OUT = 16


def warc_record(url: Column, html: Column) -> Column:
    """A WARC response record as text: header lines, a blank line, the page and two line ends."""
    page = F.coalesce(html, F.lit(""))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nContent-Length: "))
    return F.concat(head, F.octet_length(page).cast("string"), F.lit("\r\n\r\n"), page, F.lit("\r\n\r\n"))


def record_hashes(records: DataFrame) -> DataFrame:
    """Hash rows (file, offset, payload); a null payload hashes unlike an empty one."""
    payload = F.col("payload").cast("binary")
    return records.select(
        F.col("file").cast("string"), F.col("offset").cast("long"),
        F.coalesce(F.octet_length(payload), F.lit(0)).cast("long").alias("length"), F.coalesce(F.sha2(payload, 256), F.lit("null")).alias("digest"),
    )


def _combined(rows: DataFrame, order: str, width: int) -> DataFrame:
    """Hash each range of `width` of a level's positions: file, node, digest."""
    members = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), "digest")))
    text = F.array_join(F.transform(members, lambda m: F.concat_ws(":", m["at"], m["digest"])), ",")
    return rows.groupBy("file", F.floor(F.col(order) / width).alias("node")).agg(F.sha2(text.cast("binary"), 256).alias("digest"))


def _differing(mine: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that one side lacks."""
    both = mine.select(*keys, F.col("digest").alias("mine")).join(other.select(*keys, F.col("digest").alias("other")), keys, "full")
    return both.filter(~F.col("mine").eqNullSafe(F.col("other"))).select(keys)


def audit(primary: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Locate the records in which two copies of an archive differ.

    Both take (file, offset, payload); other columns are ignored.  Returns file, offset, status
    (`damaged`, `missing` from the replica, `surplus` there), and both sides' length and digest.
    Equal archives and empty ones give no rows.  Rows without file or offset are no
    records.  A record that is repeated whole counts once; different records at one place are
    all compared.
    """
    leaves = [stored(record_hashes(x).filter("file is not null and offset is not null").distinct(), "record-hashes") for x in (primary, replica)]
    levels = [[stored(_combined(x, "offset", range_bytes), "merkle") for x in leaves]]
    highest = max((x.agg(F.max("node")).first()[0] or 0) for x in levels[0])
    while highest:
        levels.append([stored(_combined(x, "node", FAN_OUT), "merkle") for x in levels[-1]])
        highest //= FAN_OUT
    wrong = _differing(*levels[-1], ["file", "node"])
    for sides in levels[-2::-1]:
        wrong = wrong.withColumnRenamed("node", "parent")
        mine, other = (x.withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(wrong, ["file", "parent"], "left_semi") for x in sides)
        wrong = stored(_differing(mine, other, ["file", "node"]), "merkle-wrong")
    below = [x.withColumn("node", F.floor(F.col("offset") / range_bytes)).join(wrong, ["file", "node"], "left_semi").drop("node") for x in leaves]
    mine, other = (x.groupBy("file", "offset").agg(F.sort_array(F.collect_list(F.struct("digest", "length"))).alias(name)) for x, name in zip(below, ("mine", "other"), strict=True))
    both = mine.join(other, ["file", "offset"], "full").filter(~F.col("mine").eqNullSafe(F.col("other")))
    status = F.when(F.col("other").isNull(), "missing").when(F.col("mine").isNull(), "surplus").otherwise("damaged")
    value = lambda side, field: F.element_at(F.col(side), 1)[field].alias(f"{side}_{field}")
    return both.select("file", "offset", status.alias("status"), value("mine", "length"), value("other", "length"), value("mine", "digest"), value("other", "digest"))
