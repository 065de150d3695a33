"""Store a corpus as a single sequence of token IDs with random access.

A store is a directory with two Parquet tables. ``segments`` holds runs of whole documents, with
their IDs encoded as directly addressable codes. ``parts`` has one row per write task, with the
corpus position of its first ID; it is written last and serves as the completion marker.
"""

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    crc32,
    explode,
    expr,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm import addressable_codes as codes
from tickloom.llm.frames import valid_text
from tickloom.llm.tokenizing import TextEncoder, WordEncoder
from tickloom.llm.words import counts_to_offsets, split_batches, chunk_ranges

_SEGMENTS_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    f"levels {codes.LEVELS_TYPE}"
)
_ENCODE_BATCH_BYTES = 4 << 20
_POSITIONS_PER_REQUEST = 1 << 18


def write_tokens(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    by_word: bool = False,
    segment_tokens: int = 1 << 17,
) -> None:
    """Tokenize every text, append ``eos_id`` to each, and write a new store in ``doc_id`` order.

    ``by_word`` is several times faster and gives the same IDs if the tokenizer drops whitespace
    and no token spans it. A null or empty text is stored as just ``eos_id``. Rows are not
    deduplicated; null document IDs sort first, and ties are broken by the text's CRC-32. Documents
    are never split, so a long one produces a long segment. Empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENTS_SCHEMA))

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers keep broadcast values between tasks, so the encoder's word cache is reused.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = (WordEncoder if by_word else TextEncoder)(
                state["definition"]
            )
        batch_offset = 0
        for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
            ids, counts = state["encoder"].encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_id)
            lengths = counts + 1
            doc_offsets = counts_to_offsets(lengths)
            for start, stop in chunk_ranges(lengths, segment_tokens):
                segment = {
                    "part": batch["part"][0].as_py(),
                    "offset": batch_offset + doc_offsets[start],
                    "n_tokens": doc_offsets[stop] - doc_offsets[start],
                    "doc_ids": batch["doc_id"][start:stop].to_pylist(),
                    "lengths": lengths[start:stop],
                    "levels": codes.encode(ids[doc_offsets[start] : doc_offsets[stop]]),
                }
                yield pa.RecordBatch.from_pylist([segment], schema)
            batch_offset += len(ids)

    # Salt the range key so that many identical rows can still be split across partitions.
    tiebreakers = {
        "checksum": crc32(col("text").cast("binary")),
        "salt": spark_partition_id(),
    }
    (
        docs_df.select(col("doc_id").cast("long"), valid_text())
        .withColumns(tiebreakers)
        .repartitionByRange("doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", *tiebreakers)
        .select("doc_id", "text", spark_partition_id().alias("part"))
        .mapInArrow(encode_segments, _SEGMENTS_SCHEMA)
        .write.options(
            **{"parquet.enable.dictionary": "false", "parquet.block.size": 32 << 20}
        )
        .parquet(f"{path}/segments", compression="none")
    )
    part_sizes_df = (
        _read_segment_table(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_documents(
    spark: SparkSession, path: str, *, with_ids: bool = True
) -> DataFrame:
    """Decode a store into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optional ``ids``.

    The checksum is computed over a document's decoded IDs as little-endian 32-bit integers.
    """

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _rows(batches):
            ids = codes.decode(segment["levels"], segment["n_tokens"])
            doc_offsets = counts_to_offsets(segment["lengths"])
            columns = {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids_crc32": [
                    zlib.crc32(doc_tokens)
                    for doc_tokens in np.split(ids, doc_offsets[1:-1])
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    doc_offsets, ids.astype(np.int64)
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return _read_segments_with_start(spark, path).mapInArrow(
        decode_segments, f"{schema}, ids array<long>" if with_ids else schema
    )


def read_tokens_at(positions_df: DataFrame, path: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct ``position`` without decoding adjacent tokens.

    Null and out-of-range positions are dropped.
    """

    def read_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _rows(batches):
            offsets = np.array(segment["positions"], np.int64) - segment["start"]
            offsets = offsets[(offsets >= 0) & (offsets < segment["n_tokens"])]
            ids = codes.decode_ids_at(segment["levels"], offsets).astype(np.int64)
            yield pa.record_batch(
                {"position": offsets + segment["start"], "token_id": ids}
            )

    bucket_size = _POSITIONS_PER_REQUEST
    requests_df = positions_df.groupBy(
        expr(f"position div {bucket_size}").alias("request")
    ).agg(collect_set("position").alias("positions"))
    request_bucket = explode(
        expr(
            f"sequence(start div {bucket_size}, (start + n_tokens - 1) div {bucket_size})"
        )
    )
    segments_df = _read_segments_with_start(positions_df.sparkSession, path).withColumn(
        "request", request_bucket
    )
    return segments_df.join(requests_df, "request").mapInArrow(
        read_ids, "position long, token_id long"
    )


def _read_segment_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _read_segments_with_start(spark: SparkSession, path: str) -> DataFrame:
    parts_df = broadcast(
        spark.read.schema("part int, part_start long").parquet(f"{path}/parts")
    )
    segments_df = _read_segment_table(spark, path).join(parts_df, "part")
    return segments_df.withColumn("start", col("part_start") + col("offset"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield from batch.slice(row_idx, 1).to_pylist()
