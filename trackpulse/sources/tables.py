"""Read the pipeline's tables from a folder of parquet tables.

Each table ``name`` lives at ``{folder}/{name}.parquet`` and is read with its
declared schema, so column pruning and filter pushdown reach the scan and no
footer is sampled for inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackpulse.config import configure_session
from trackpulse.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one named table with its declared schema."""
    configure_session(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_glob(folder: str, name: str) -> str:
    """A path pattern the file stream source accepts for a table.

    The file source needs a folder or a glob; a one-character class turns the
    table path into a glob that matches a single file as well as a folder of
    part files.
    """
    base = table_path(folder, name)
    head, _, tail = base.rpartition("/")
    return f"{head}/[{tail[0]}]{tail[1:]}"


class Tables:
    """Named access to a folder of tables: ``Tables(spark, folder).posts()``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def posts(self) -> DataFrame:
        return self.read("posts")

    def feed_lines(self) -> DataFrame:
        return self.read("feed_lines")

    def link_messages(self) -> DataFrame:
        return self.read("link_messages")

    def catalog(self) -> DataFrame:
        return self.read("catalog")

    def lookup_responses(self) -> DataFrame:
        return self.read("lookup_responses")

    def artist_shares(self) -> DataFrame:
        return self.read("artist_shares")

    def refresh_ticks(self) -> DataFrame:
        return self.read("refresh_ticks")
