"""Load input tables, each stored in the data directory as a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from cabinpulse.schemas import TABLES
from cabinpulse.sources.files import Folder

# A Parquet row group can be this large and cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema, falling back to the stored Parquet schema.

    Set `spread` before expensive per-row work, such as parsing or scoring. A table too small for its scan to
    use every core is then repartitioned across all cores; larger tables are never shuffled.
    """
    folder = Folder(spark, data_dir)
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    df = reader.parquet(folder.path(f"{name}.parquet"))
    num_cores = spark.sparkContext.defaultParallelism
    if (
        spread
        and folder.size(f"{name}.parquet") < num_cores * _ROW_GROUP_BYTES
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores)
    return df
