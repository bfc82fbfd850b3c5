"""Publishing tables in the session catalog so any SQL query can scan them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{_quote_path(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _drop_external(spark: SparkSession, name: str) -> None:
    """Drops an earlier registration; only external tables, whose files stay."""
    if not spark.catalog.tableExists(name):
        return
    kind = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Type'").collect()
    if kind and kind[0]["data_type"].strip().upper() != "EXTERNAL":
        raise RuntimeError(f"{name} is a managed table; refusing to replace it")
    spark.sql(f"DROP TABLE {name}")


def register_table(
    spark: SparkSession,
    path: str,
    database: str,
    table: str,
    fmt: str = "parquet",
    columns_ddl: str | None = None,
    options: dict[str, str] | None = None,
    database_location: str | None = None,
) -> DataFrame:
    """Registers files at ``path`` as external table ``database.table`` and returns a scan.

    An earlier external registration of the name is replaced; the files are
    never touched.
    """
    ensure_database(spark, database, database_location)
    name = f"`{database}`.`{table}`"
    _drop_external(spark, name)
    cols = f" ({columns_ddl})" if columns_ddl else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{_quote_path(v)}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {name}{cols} USING {fmt}{opts} LOCATION '{_quote_path(path)}'")
    return spark.table(name)


def list_tables(spark: SparkSession, database: str) -> tuple[list[str], list[str]]:
    """Database names, and table names in ``database``."""
    databases = [r[0] for r in spark.sql("SHOW DATABASES").collect()]
    tables = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN `{database}`").collect()]
    return databases, tables


def publish_inferred_table(
    spark: SparkSession,
    folder: str,
    database: str,
    table: str,
    sep: str = ",",
    database_location: str | None = None,
) -> list[tuple[int, str, str]]:
    """Discovers the columns of a folder of delimited files and publishes them as a table.

    Columns are named by position (``col0``, ``col1``, ...) with a type per
    position, as a catalog crawler would; a person then sets the real names
    (see ``apply_bar_schema``).  Returns ``(position, column_name, data_type)``.
    """
    from tickerflow.sources.bar_files import infer_columns

    lines = spark.read.option("recursiveFileLookup", "true").text(folder).withColumnRenamed("value", "line")
    columns = infer_columns(lines, sep=sep)
    ddl = ", ".join(f"`{name}` {kind}" for _, name, kind in columns)
    register_table(
        spark,
        folder,
        database,
        table,
        fmt="csv",
        columns_ddl=ddl,
        options={"recursiveFileLookup": "true", "mode": "PERMISSIVE", "sep": sep},
        database_location=database_location,
    )
    return columns
