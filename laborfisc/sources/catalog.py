"""Publish stored datasets as external catalog tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from laborfisc.errors import JobError
from laborfisc.sources.files import Files
from laborfisc.sources.lake import Bundle


def publish_bundle(
    bundle: Bundle,
    namespace: str,
    dataframes: Mapping[str, DataFrame],
    partition_by: Mapping[str, Sequence[str]],
) -> dict[str, DataFrame]:
    """Write the DataFrames and register them as `<namespace>.<name>` tables.

    Creates the namespace if needed. The tables are external, so replacing one deletes no data;
    managed tables are never replaced.

    The catalog can only swap one table at a time, so all are first created as staging tables. The
    last table in `dataframes` holds the foreign keys to the others, so it is dropped first and
    renamed last. Readers may find it missing, but never paired with tables from another version.
    """
    spark = bundle.spark
    catalog = spark.catalog
    tables = {name: f"{namespace}.{name}" for name in dataframes}
    staging_tables = {name: f"{table}_next" for name, table in tables.items()}
    for table in filter(
        catalog.tableExists, [*tables.values(), *staging_tables.values()]
    ):
        if catalog.getTable(table).tableType != "EXTERNAL":
            raise JobError(
                f"{table} is not an external table; publish to another namespace"
            )

    def drop_table(table: str) -> None:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table})

    output_path = bundle.write(dataframes, partition_by)
    # Use absolute paths, since the catalog resolves relative ones against its warehouse directory.
    root, data_dir = map(Files(spark, bundle.path).absolute, (bundle.path, output_path))
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :path",
        {"namespace": namespace, "path": root},
    )
    for name, staging_table in staging_tables.items():
        drop_table(staging_table)
        columns_ddl = ", ".join(
            f"`{column}` {dtype}" for column, dtype in dataframes[name].dtypes
        )
        partition_cols = ", ".join(partition_by.get(name, ()))
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({columns_ddl}) USING {bundle.file_format.name}"
            + (f" PARTITIONED BY ({partition_cols})" if partition_cols else "")
            + " LOCATION :path",
            {"table": staging_table, "path": f"{data_dir}/{name}"},
        )
        if partition_cols:
            catalog.recoverPartitions(staging_table)

    for table in reversed(tables.values()):
        drop_table(table)
    for name, table in tables.items():
        rename_sql = "ALTER TABLE IDENTIFIER(:draft) RENAME TO IDENTIFIER(:table)"
        spark.sql(rename_sql, {"draft": staging_tables[name], "table": table})
    return {name: spark.table(table) for name, table in tables.items()}
