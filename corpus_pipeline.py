"""From raw documents to a training mix: the stages of the corpus pipeline, in order.

Each stage takes (spark, docs, tables_dir) and returns the documents that the
next one works on.  Between stages they are written as Parquet, so a stage
starts from complete files whatever happens to the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import leaks, mixing, ngram_join, pii, toxicity
from ledgerline.llm.storage import stored
from ledgerline.plans.inputs import table

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("near duplicates", ngram_join.keep_one_of_each),
    ("benchmark leaks", leaks.drop_leaking),
    ("personal data", pii.mask_corpus),
    ("source mix", mixing.mix_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
