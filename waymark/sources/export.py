"""Read tables from an export: a folder with one `NAME.parquet` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from waymark.sources.catalog import CATALOG_SOURCE, Catalog
from waymark.sources.schemas import COLUMNS, schema_ddl, required_columns
from waymark.storage import folders
from waymark.storage.site_index import SiteIndex, push_down_site_filter
from waymark.storage.tables import TableSet


class SchemaError(ValueError):
    """Raised when a table is missing a required column or has a column of the wrong type."""


def read_table(
    spark: SparkSession, source: str, table: str, sites: DataFrame | None = None
) -> DataFrame:
    """Read one table with its declared schema.

    `source` may also be a folder of tables written by `load_content` or a database snapshot, or
    `catalog:DATABASE`. If `sites` is given, files and pages with no matching rows are pruned where
    the storage supports it. The result may still include rows from other sites.
    """
    if sites is not None and (index := _load_site_index(spark, str(source), table)):
        return index.read(schema_ddl(table), sites)
    df = _scan_table(spark, str(source), table)
    return df if sites is None else push_down_site_filter(df, sites)


def stream_table(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one table as a stream, processing each file once as it arrives."""
    if not folders.exists(spark, f"{source}/{table}.parquet"):
        raise FileNotFoundError(f"there is no {source}/{table}.parquet to follow")
    reader = spark.readStream.schema(schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{source}/{table}[.]parquet")


def validate_schema(spark: SparkSession, source: str, table: str) -> None:
    """Check the stored table against its declared schema; raise `SchemaError` listing all errors."""
    stored_types = dict(spark.read.parquet(f"{source}/{table}.parquet").dtypes)
    errors = _missing_column_errors(table, stored_types) + [
        f"column {name} is {stored_types[name]}, expected {dtype}"
        for name, dtype in COLUMNS[table].items()
        if stored_types.get(name, dtype) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the table's declared columns, filling missing optional columns with nulls."""
    actual_columns = df.columns
    if errors := _missing_column_errors(table, actual_columns):
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            f"CAST({name if name in actual_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in COLUMNS[table].items()
        )
    )


def _load_site_index(spark: SparkSession, source: str, table: str) -> SiteIndex | None:
    if source.startswith(CATALOG_SOURCE) or folders.exists(
        spark, f"{source}/{table}.parquet"
    ):
        return None
    version = TableSet(spark, source).committed(table)
    return index if version and (index := SiteIndex(spark, version)).exists() else None


def _scan_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    if source.startswith(CATALOG_SOURCE):
        return conform_to_schema(
            Catalog(spark, source.removeprefix(CATALOG_SOURCE)).read(table), table
        )
    path = f"{source}/{table}.parquet"
    if folders.exists(spark, path):
        return spark.read.schema(schema_ddl(table)).parquet(path)
    df = TableSet(spark, source).read(table, schema_ddl(table))
    if df is None:
        raise FileNotFoundError(f"neither {path} nor {source}/{table} holds a table")
    return conform_to_schema(df, table)


def _missing_column_errors(table: str, actual_columns) -> list[str]:
    return [
        f"column {name} is missing"
        for name in required_columns(table)
        if name not in actual_columns
    ]
