"""Named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The source and state tables a deployment keeps side by side in one folder.
SOURCE_TABLES = ("connections", "flows", "binaries", "webpages")
STATE_TABLES = (
    "feature_rows",
    "predictions",
    "verdicts",
    "model_registry",
    "raw_messages",
    "image_files",
    "detections",
    "box_marks",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet folder, or no rows if nothing was written there yet.  Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(found)


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType | str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name``, whether it is a folder of files or a single one.

    A stream can't be given a single file, so then its folder is read with a filter on the name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    folder = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(path).isDirectory()
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if folder:
        return reader.parquet(table_path(root, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
