"""Commands that run the built-in queries on files and load external data."""

import inspect
from itertools import groupby

from pyspark.sql import DataFrame

from tickloom.cli.options import Call, CommandRegistry
from tickloom.plans.catalog import discover_queries
from tickloom.sources import files

commands = CommandRegistry()


@commands.taking()
def queries(call: Call) -> None:
    """List the built-in queries."""
    for module, query_fns in groupby(discover_queries().values(), inspect.getmodule):
        print(f"\n{_get_doc_summary(module)}")
        for query_fn in query_fns:
            print(f"  {query_fn.__name__:<27}{_get_doc_summary(query_fn)}")


@commands.taking("name")
def describe(call: Call) -> None:
    """Describe the output and purpose of a built-in query."""
    print(inspect.getdoc(discover_queries()[call.name]))


@commands.taking("name", "--data", "--out")
def query(call: Call) -> DataFrame:
    """Run a built-in query on a directory of tables."""
    return discover_queries()[call.name](call.spark, call.data)


@commands.taking("path", "--schema", "--storage", "--in-nanos", "--out")
def load_parquet(call: Call) -> DataFrame:
    """Read the columns declared in the schema from an external Parquet file."""
    return files.load_parquet(
        call.spark, call.path, call.schema, dict(call.storage), call.in_nanos
    )


@commands.taking("path", "--out")
def load_csv(call: Call) -> DataFrame:
    """Read CSV files with a header row, inferring the schema."""
    return files.load_csv(call.spark, call.path)


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
