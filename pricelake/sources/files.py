"""The drop folder: recursive listings, file-version streams and object fetches.

A listing carries ``path, modification_time, length`` and, where it is
needed, ``content``.  Spark's binary file source reads a file's bytes only
when the ``content`` column is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Schema of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


#: Files that one batch of a followed folder holds at most.
MAX_FILES = 1_000


def _normalise(df: DataFrame, with_content: bool) -> DataFrame:
    if with_content:  # a file longer than Spark reads into one value would end the job
        most = int(df.sparkSession.conf.get("spark.sql.sources.binaryFile.maxLength", str(2**31 - 1)))
        df = df.filter(F.col("length") <= most)
    cols = [F.col("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
            F.col("length")]
    if with_content:
        cols.append(F.col("content"))
    return df.select(*cols)


def scan_folder(spark: SparkSession, root: str, with_content: bool = False,
                modified_after: str | None = None) -> DataFrame:
    """Recursive listing of the files under ``root``, one row per file.

    ``modified_after`` (``YYYY-MM-DDTHH:mm:ss``) skips older files at
    listing time, which bounds the bytes read by an incremental landing.
    """
    reader = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
              .option("ignoreMissingFiles", True).option("ignoreCorruptFiles", True))
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    return _normalise(reader.load(root), with_content)


def stream_folder(spark: SparkSession, root: str, max_files: int | None = MAX_FILES) -> DataFrame:
    """Files under ``root`` as a stream: existing files first, then new ones.

    A file that vanishes or cannot be read is skipped and the stream goes on.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", True)
              .option("ignoreMissingFiles", True).option("ignoreCorruptFiles", True))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _normalise(reader.load(root), with_content=True)
