"""Readers for input tables, each a Parquet file or folder at ``DATA_DIR/NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricelake.cluster import estimate_size_bytes
from pricelake.operators.star import StarSchema
from pricelake.schemas import TABLE_SCHEMAS
from pricelake.sources.files import Location

STAR_TABLES = ("fact_price_monthly", "dim_commodity", "dim_region")

# By default Spark silently skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "365000d"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from its files are null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the fact table and both dimension tables."""
    return StarSchema(*(read_table(spark, data_dir, name) for name in STAR_TABLES))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, in micro-batches of up to 256 GiB by default.

    New files are detected by path, regardless of their modification time.
    """
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.options(
        **(rate_limit or {"maxBytesPerTrigger": 256 * 1024**3})
    )
    reader = reader.option("maxFileAge", _MAX_FILE_AGE).schema(TABLE_SCHEMAS[name])
    # The streaming reader rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def has_few_splits(df: DataFrame) -> bool:
    """Return whether scanning ``df`` would produce too few input splits to use every core."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        estimate_size_bytes(df) < num_cores * split_bytes
        and len(df.inputFiles()) < num_cores
    )


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition ``df`` evenly if it has fewer input splits than there are cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if has_few_splits(df) else df


def read_documents(
    spark: SparkSession, data_dir: str, name: str, stream: bool = False
) -> DataFrame:
    """Read pages, sheets or feed items, repartitioning if needed so that parsing uses all cores.

    Documents compress well, so a table can have very few splits yet be expensive to parse. For a
    stream, the decision to repartition is based on the files present at startup.
    """
    if not stream:
        return repartition_if_few_splits(read_table(spark, data_dir, name))
    stream_df = stream_table(spark, data_dir, name)
    table_exists = Location(spark, f"{data_dir}/{name}.parquet").exists()
    if table_exists and has_few_splits(read_table(spark, data_dir, name)):
        return stream_df.repartition(spark.sparkContext.defaultParallelism)
    return stream_df
