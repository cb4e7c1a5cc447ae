"""The corpus pipeline: from raw documents to token ids, stage by stage.

Every stage takes ``(spark, docs, root)``, where ``root`` is the folder of the
tables, and works on all documents the stage before it kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deliverlake.llm.decontamination import drop_contaminated
from deliverlake.llm.encoding import encode_documents
from deliverlake.llm.fingerprints import keep_one_per_group
from deliverlake.llm.frames import materialize, table
from deliverlake.llm.quality import keep_good_documents
from deliverlake.llm.repeats import remove_repeats


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the rules themselves or come from a host that nearly always does."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return keep_one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that already stand in an earlier document."""
    return remove_repeats(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, table(spark, root, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every document."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` below ``root``, each written and read back before the next."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
