"""Register partitioned tables in the Spark catalog so they can be queried without this library.

Each entry is an external, partitioned Parquet table. Its location is a single directory or a glob over the
directories holding the current data, and partitions are discovered at read time. Updating the location
therefore switches all readers to the next version atomically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from linkledger.functions.text import to_sql_literals
from linkledger.sources.folders import Folder

_DATA_PROPERTY = "linkledger.data"


def read_options(data_dir: Folder) -> dict[str, str]:
    """Return the options that let Spark read partition directories from multiple writes as one table."""
    return {"basePath": data_dir.uri, "ignoreInvalidPartitionPaths": "true"}


def resolve_table_name(spark: SparkSession, name: str, data_dir: Folder) -> str:
    """Return the database-qualified name, which must be unused or already refer to the table in ``data_dir``."""
    name = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
    if not spark.catalog.databaseExists(name.rpartition(".")[0]):
        raise ValueError(f"the catalog has no database for {name}")
    if spark.catalog.tableExists(name):
        properties = dict(
            spark.sql(
                f"SHOW TBLPROPERTIES IDENTIFIER({to_sql_literals(name)})"
            ).collect()
        )
        if properties.get(_DATA_PROPERTY) != data_dir.uri:
            raise ValueError(f"{name} is already the name of another table")
    return name


def register_table(
    spark: SparkSession, name: str, data_dir: Folder, state: Mapping[str, Any]
) -> None:
    """Point catalog table ``name`` at a committed state. It is briefly unavailable only if the schema changed."""
    table = f"IDENTIFIER({to_sql_literals(resolve_table_name(spark, name, data_dir))})"
    partition_col = state["partitioned_by"]
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromJson(state["schema"])
    }
    dtypes[partition_col] = dtypes.pop(partition_col, "int")
    location = to_sql_literals(_location_glob(data_dir, state["folders"]))
    comment = to_sql_literals(str(state["properties"].get("description", "")))
    if spark.catalog.tableExists(name):
        if {
            col.name: col.dataType for col in spark.catalog.listColumns(name)
        } == dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('comment' = {comment})")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {table}")
    # This setting is fixed at table creation. Use a separate session so it does not affect other threads.
    ddl_session = spark.newSession()
    ddl_session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    ddl_session.sql(
        f"CREATE TABLE {table} ({', '.join(f'`{col}` {dtype}' for col, dtype in dtypes.items())}) USING parquet "
        f"OPTIONS ({_listed(read_options(data_dir))}) PARTITIONED BY ({partition_col}) LOCATION {location} COMMENT {comment} "
        f"TBLPROPERTIES ({_listed({_DATA_PROPERTY: data_dir.uri, 'clustered_by': ','.join(state['clustered_by'])})})"
    )


def _location_glob(data_dir: Folder, folders: Sequence[str]) -> str:
    if not folders:
        return f"{data_dir.uri}/{data_dir.make('empty')}"
    paths_by_write = {
        write_dir: list(paths)
        for write_dir, paths in groupby(
            folders, lambda folder: folder.partition("/")[0]
        )
    }
    if len(paths_by_write) == 1 and data_dir.find(f"{min(paths_by_write)}/*=*") == list(
        folders
    ):
        return f"{data_dir.uri}/{min(paths_by_write)}"
    globs = [
        f"{write_dir}/*={{{','.join(path.rpartition('=')[2] for path in paths)}}}"
        for write_dir, paths in paths_by_write.items()
    ]
    return f"{data_dir.uri}/{{{','.join(globs)}}}"


def _listed(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{to_sql_literals(key)} = {to_sql_literals(value)}"
        for key, value in properties.items()
    )
