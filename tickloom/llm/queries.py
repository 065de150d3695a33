"""Queries that run the corpus operators with standard settings on a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from tickloom.llm import (
    decontamination,
    divergence,
    jaccard,
    line_windows,
    mixing,
    pseudonyms,
    sharding,
    token_store,
    toxicity,
)
from tickloom.llm.frames import text_or_empty
from tickloom.sources.tables import get_table_path
from tickloom.storage import HadoopPath
from tickloom.workspace import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 8
SITE_RULES = ()

# Spark redacts config keys containing "secret". The fallback is public and offers no protection.
SECRET_CONFIG_KEY = "spark.tickloom.pseudonymSecret"
DEMO_SECRET = "demonstration only"

_REPARTITION_BYTES_RANGE = range(2 << 20, 64 << 20)


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table.

    A single file too small for Spark to split is repartitioned, as text processing is expensive.
    """
    path = get_table_path(sf_dir, name)
    df = spark.read.parquet(path)
    if (HadoopPath(spark, path).file_size() or 0) in _REPARTITION_BYTES_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the documents whose labels are not held out."""
    labels = read(spark, sf_dir, "labels").select("doc_id", "toxic")
    return toxicity.fit(read(spark, sf_dir, "documents"), labels.filter(~held_out()))


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to a random-access token store and read back one row per document."""
    path = create_scratch_folder(spark, "tokens")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_store.write_tokens(
        read(spark, sf_dir, "documents"),
        path,
        tokenizer_path,
        EOS_TOKEN_ID,
        by_word=True,
    )
    return token_store.read_documents(spark, path, with_ids=False)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove three-line windows that already occur earlier in the corpus from each text."""
    return line_windows.remove_repeated_windows(
        read(spark, sf_dir, "documents").select("doc_id", "text")
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition counts, distance to the nearest language, and verdict."""
    docs = read(spark, sf_dir, "documents")
    return divergence.judge(docs, divergence.fit_profiles(docs))


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    return jaccard.find_similarity_components(
        read(spark, sf_dir, "documents"), width=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans."""
    docs = read(spark, sf_dir, "documents")
    return toxicity.score(docs, toxicity_model(spark, sf_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_words",
        "spans",
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a corpus-sized token budget with flattened source weights and at most four epochs."""
    return mixing.draw(read(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the supporting evidence."""
    return decontamination.find_leaks(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    checksum = crc32(text_or_empty().cast("binary"))
    return sharding.assign_shards(
        docs.withColumn("text_crc32", checksum), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def pseudonymized_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text, using the secret set in ``SECRET_CONFIG_KEY``."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET))
