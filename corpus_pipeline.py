"""From raw documents to a weighted training corpus.

STAGES run in order; each reads what its predecessor kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daycast.llm import corpus
from daycast.llm.tables import stored, table

STAGES = [
    ("language", corpus.keep_known_languages),
    ("near-duplicates", corpus.keep_one_of_near_copies),
    ("repeated passages", corpus.cut_repeated_passages),
    ("benchmark decontamination", corpus.drop_contaminated),
    ("source mix", corpus.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
