"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the schema of ``docs``,
regardless of its column names; the last overwrites only the columns it adds. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import decontamination, jaccard, mixing, queries, sharding, toxicity
from tickloom.llm.frames import stored

# Drop 20% of the tokens to rebalance the sources without repeating any document.
MIXTURE_CONFIG = mixing.MixtureConfig(budget_share=0.8, max_epochs=1.0)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the toxicity model flags. Null and empty texts are also scored.

    The model is trained on the labelled documents in ``sf_dir``, so ``docs`` can be any corpus.
    """
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per near-duplicate cluster. Rows without words are kept."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows to downweight large sources. A null source is treated as its own source."""
    return mixing.mix(docs, MIXTURE_CONFIG)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. Null text is treated as an empty string."""
    return sharding.assign_shards(docs, queries.NUM_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
