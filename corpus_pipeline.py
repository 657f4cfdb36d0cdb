"""From raw documents to packed training sequences: filter, deduplicate, pack.

Each stage reads what the one before kept.  All but the last return the
columns of ``documents``; the last returns where every piece of text goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfold.llm import exact_dedup, near_dedup, packing, substring_dedup, toxicity
from trackfold.llm.storage import read, written

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("exact copies", exact_dedup.drop_exact_copies),
    ("near copies", near_dedup.drop_near_copies),
    ("repeated passages", substring_dedup.drop_repeats),
    ("packing", packing.pack_stage),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the corpus, writing what each returns."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
