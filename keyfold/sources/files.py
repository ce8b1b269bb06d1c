"""Read raw document files from a file system."""

from pyspark.sql import DataFrame, SparkSession


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file under ``path``, with columns ``file_id``, ``file_name`` and ``body``.

    The ID is the file's modification time, so files are published oldest first and a rewritten file
    is treated as new. The body is null if the file is not valid UTF-8.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.selectExpr(
        "unix_millis(modificationTime) AS file_id",
        "path AS file_name",
        "try_validate_utf8(CAST(content AS string)) AS body",
    )
