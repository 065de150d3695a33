"""Readers for external files and writers for uploads and partitioned Parquet exports."""

import posixpath
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    first,
    lit,
    regexp_replace,
    replace,
    sort_array,
    substring_index,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickloom.functions.payloads import parse_number
from tickloom.functions.times import from_epoch_nanos, from_iso_time
from tickloom.sources.tables import read_parquet_stream
from tickloom.storage import HadoopPath

_CSV_OPTIONS = {"header": "true", "escape": '"', "timeZone": "UTC"}
_GLOB_CHARS_PATTERN = r"[\\{}\[\]*?]"
# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@contextmanager
def _translate_path_not_found(path: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(
            f"cannot read {path}: there is no such file or folder"
        ) from error


def load_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    storage_options: Mapping[str, str] | None = None,
    in_nanos: Collection[str] = (),
) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema, matching columns by name.

    ``storage_options`` are Hadoop settings scoped to this read, such as the region and credentials
    provider for an ``s3a://`` path. ``in_nanos`` lists timestamp columns stored in nanoseconds, as
    pandas writes them. Spark rejects that type, so they are read as longs and then converted.
    """
    read_schema = _replace_field_types(StructType.fromDDL(schema), in_nanos, LongType())
    with _translate_path_not_found(path):
        df = (
            spark.read.schema(read_schema)
            .options(**(storage_options or {}))
            .parquet(path)
        )
    return df.withColumns({name: from_epoch_nanos(name) for name in in_nanos})


def load_csv(
    spark: SparkSession,
    path: str,
    text_columns: Collection[str] = (),
    file_column: str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files into one DataFrame, using each file's header and inferring column types.

    Column order may differ between files, and missing columns are null. Every non-empty data line
    produces a row. ``text_columns`` are read as strings even if all their values look numeric, such
    as '007'. If set, ``file_column`` names an extra column holding each row's source file name.
    """
    options = {**_CSV_OPTIONS, **options}
    with _translate_path_not_found(path):
        file_groups = _group_files_by_header(spark.read.options(**options).text(path))
    schemas = [
        _replace_field_types(
            spark.read.options(**options).csv(group.files, inferSchema=True).schema,
            text_columns,
            StringType(),
        )
        for group in file_groups
    ]
    common_types = _infer_common_types(
        schema for schema, group in zip(schemas, file_groups) if group.has_rows
    )
    metadata_columns = {file_column: col("_metadata.file_name")} if file_column else {}

    dfs = []
    for group, inferred_schema in zip(file_groups, schemas):
        schema = StructType(
            [
                StructField(f.name, common_types.get(f.name, f.dataType))
                for f in inferred_schema
            ]
        )
        dfs.append(
            spark.read.options(**options)
            .csv(group.files, schema)
            .withColumns(metadata_columns)
        )
        if group.has_blank_lines:
            # Spark's CSV reader skips space-only lines. Restore each as a row with only its first field.
            blank_lines_df = (
                spark.read.options(**options).text(group.files).where(_is_blank_line())
            )
            first_column = (
                col("value").try_cast(schema[0].dataType).alias(schema[0].name)
            )
            dfs.append(
                blank_lines_df.withColumns(metadata_columns).select(
                    first_column, *metadata_columns
                )
            )
    if not dfs:
        return spark.range(0).drop("id")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _is_blank_line() -> Column:
    return col("value").rlike(r"\A +\z")


def _group_files_by_header(lines_df: DataFrame) -> list[Row]:
    """Group ``files`` by header, flagging groups that contain data rows or space-only lines."""
    is_non_blank = trim("value") != ""
    header_candidate = when(
        is_non_blank & (col("_metadata.file_block_start") == 0), col("value")
    )
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    file_stats_df = lines_df.groupBy(
        regexp_replace(file_path, _GLOB_CHARS_PATTERN, r"\\$0").alias("file")
    ).agg(
        first(header_candidate, ignorenulls=True).alias("header"),
        (count_if(is_non_blank) > 1).alias("has_rows"),
        bool_or(_is_blank_line()).alias("has_blank_lines"),
    )
    flags = [bool_or(name).alias(name) for name in ("has_rows", "has_blank_lines")]
    files = sort_array(collect_list("file")).alias("files")
    return sorted(file_stats_df.dropna().groupBy("header").agg(files, *flags).collect())


def _infer_common_types(schemas: Iterable[StructType]) -> dict[str, DataType]:
    """Return a common type for each column across the schemas, widening on conflict."""
    common_types: dict[str, DataType] = {}
    for field in chain.from_iterable(schemas):
        candidate_types = {field.dataType, common_types.get(field.name, field.dataType)}
        if len(candidate_types) == 1:
            common_types[field.name] = field.dataType
        elif all(isinstance(data_type, IntegralType) for data_type in candidate_types):
            common_types[field.name] = LongType()
        elif all(isinstance(data_type, NumericType) for data_type in candidate_types):
            common_types[field.name] = DoubleType()
        else:
            common_types[field.name] = StringType()
    return common_types


def _replace_field_types(
    schema: StructType, names: Collection[str], data_type: DataType
) -> StructType:
    return StructType(
        [StructField(f.name, data_type) if f.name in names else f for f in schema]
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast columns to the target schema. Missing columns and uncastable values become null.

    One invalid value can make schema inference widen a column, even to string; this narrows it back.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *[
            _try_cast_column(
                field.name, source_types.get(field.name), field.dataType
            ).alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )


def _try_cast_column(
    name: str, source_type: DataType | None, target_type: DataType
) -> Column:
    value = lit(None) if source_type is None else col(name)
    if isinstance(source_type, StringType) and isinstance(target_type, TimestampType):
        return from_iso_time(value)
    if isinstance(source_type, StringType) and isinstance(target_type, FractionalType):
        return parse_number(value, target_type.simpleString())
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        value = when(value % 1 == 0, value)
    return value.try_cast(target_type)


def save_uploads(uploads_df: DataFrame, output_dir: str) -> int:
    """Write each non-blank ``content`` value to ``<file_id>.csv`` and return the file count.

    Spark's writers choose their own file names, so tasks use Arrow's filesystem API instead. Each
    file is written to a temporary path and renamed when complete, so task retries are safe.
    """
    output_path = HadoopPath(uploads_df.sparkSession, output_dir)
    output_path.create()
    uri = re.sub(r"\As3a://", "s3://", output_path.uri())

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                temp_path = posixpath.join(root, f"_pending-{uuid.uuid4().hex}")
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                fs.move(temp_path, posixpath.join(root, f"{file_id}.csv"))
            yield batch.select(["file_id"])

    non_blank_df = uploads_df.select("file_id", "content").where(
        col("content").rlike(r"\S")
    )
    return non_blank_df.mapInArrow(write_batches, "file_id bigint").count()


def parse_upload_id(file_name_column: str) -> Column:
    """Extract the ``file_id`` from a column of saved upload file names."""
    return substring_index(file_name_column, ".", 1).cast("bigint")


class PartitionedParquetTable:
    """A Parquet table partitioned by a string key, which must not be null."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str = "symbol"
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self._columns = StructType.fromDDL(schema).names

    def add(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._save(df, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        self._save(df, "overwrite")

    def read(self) -> DataFrame:
        """Read the table. The explicit schema prevents a key like '007' from being parsed as 7."""
        df = self.spark.read.schema(self.schema).parquet(self.path)
        # Spark writes empty strings to the default partition, which is read back as null.
        return df.fillna({self.key: ""}).select(self._columns)

    def stream(self, value: str, **options: str) -> DataFrame:
        """Stream one partition's rows as files arrive, without listing the other partitions."""
        escaped_value = re.sub(
            _PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", value
        )
        partition_path = (
            f"{self.path}/{self.key}={escaped_value or _HIVE_DEFAULT_PARTITION}"
        )
        df = read_parquet_stream(self.spark, partition_path, self.schema, **options)
        return df.withColumn(self.key, lit(value))

    def _save(self, df: DataFrame, mode: str) -> None:
        # Rebalance so that small partitions get one file and skewed ones are split across several.
        rebalanced_df = df.select(self._columns).hint("rebalance", self.key)
        writer = rebalanced_df.write.mode(mode).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.key).parquet(self.path)
