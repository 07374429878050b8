"""Register a versioned star schema in the catalog so SQL readers always see a consistent snapshot.

Each table version gets its own typed catalog table at a fixed location. The ``star`` view unions
the current versions, and the three public tables are static views that each select one branch.
Altering that single view therefore publishes a new version atomically. Spark prunes the other
branches during planning, so filter pushdown and file statistics still apply.
"""

import zlib

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from pricelake.operators.constraints import FACT_DEFAULTS, FACT_MAX_LENGTHS
from pricelake.operators.dimensions import COMMODITY, REGION
from pricelake.schemas import FACT_SCHEMA, TABLE_SCHEMAS
from pricelake.sources.versions import Version

POINTER = "star"

_MAX_LENGTHS = {**FACT_MAX_LENGTHS, **COMMODITY.max_lengths, **REGION.max_lengths}
_DEFAULTS = {
    **{column: f"'{value}'" for column, value in FACT_DEFAULTS.items()},
    "ingested_at": "current_timestamp()",
}


def _column_ddl(column: StructField) -> str:
    max_length = _MAX_LENGTHS.get(column.name)
    default = _DEFAULTS.get(column.name)
    sql_type = (
        f"VARCHAR({max_length})" if max_length else column.dataType.simpleString()
    )
    return f"{column.name} {sql_type}" + (f" DEFAULT {default}" if default else "")


def get_or_create_version_table(database: str, table: str, version: Version) -> str:
    """Create the catalog table for this version of ``table`` if needed and return its name."""
    # Hash the root to avoid name collisions between warehouses that publish to the same database.
    suffix = f"v{version.number}_{zlib.crc32(version.root.encode()):08x}"
    spark = version.spark
    name = f"`{database}`.{table}_{suffix}"
    database_args = {"path": f"{version.root}/catalog"}
    table_args = {"path": version.path(table)}
    columns = ", ".join(map(_column_ddl, TABLE_SCHEMAS[table]))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :path", database_args
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION :path",
        table_args,
    )
    return name


def build_merged_facts_sql(base_table: str, change_paths: list[str]) -> str:
    """Return SQL that merges each fact's latest change in ``change_paths`` with ``base_table``."""
    if not change_paths:
        return base_table
    columns = ", ".join(FACT_SCHEMA.names)
    change_tables = (f"parquet.`{path.replace('`', '``')}`" for path in change_paths)
    changes_sql = " UNION ALL ".join(
        f"SELECT * FROM {table}" for table in change_tables
    )
    rank_sql = "row_number() OVER (PARTITION BY observation_id ORDER BY changed_in DESC) AS age"
    return f"""(
        SELECT {columns} FROM {base_table} ANTI JOIN ({changes_sql}) USING (observation_id)
        UNION ALL SELECT {columns} FROM (SELECT *, {rank_sql} FROM ({changes_sql})) WHERE age = 1)"""


def swap_star_sources(
    spark: SparkSession, database: str, sources: dict[str, str]
) -> None:
    """Atomically point the star schema's views at the given SQL sources."""
    columns = dict.fromkeys(
        column for table in sources for column in TABLE_SCHEMAS[table].names
    )

    def build_branch_sql(table: str) -> str:
        projection = (
            name if name in TABLE_SCHEMAS[table].names else f"NULL AS {name}"
            for name in columns
        )
        return (
            f"SELECT '{table}' AS part, {', '.join(projection)} FROM {sources[table]}"
        )

    pointer_view = f"`{database}`.{POINTER}"
    union_sql = " UNION ALL ".join(map(build_branch_sql, sources))
    ddl_command = "ALTER" if spark.catalog.tableExists(pointer_view) else "CREATE"
    spark.sql(f"{ddl_command} VIEW {pointer_view} AS {union_sql}")
    for table in sources:
        view_sql = f"SELECT {', '.join(TABLE_SCHEMAS[table].names)} FROM {pointer_view} WHERE part = '{table}'"
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.{table} AS {view_sql}")
