"""Write the track catalog back, unique on track_id.

``write_table`` stores it as a catalog table bucketed and sorted by
track_id. Joins of link records with a bucketed catalog shuffle only the
records, so a streaming ingest that re-reads the catalog every micro-batch
does not re-shuffle the whole catalog each time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from trackpulse.config import ensure_namespace
from trackpulse.operators import quality

COLUMNS = ["track_id", "track_name", "artists", "fetched_at"]


def write(catalog: DataFrame, path: str) -> None:
    """Check uniqueness, then write the catalog as a new parquet folder.

    Raises ``quality.CatalogError`` when a track id occurs twice.
    """
    quality.require_unique_ids(catalog)
    catalog.select(*COLUMNS).write.parquet(path)


def write_table(catalog: DataFrame, name: str, path: str, buckets: int | None = None) -> DataFrame:
    """Save the catalog at ``path``, bucketed and sorted by track_id with one
    file per bucket, and name it ``name`` once its track ids prove unique.
    Returns the table. The files of a refused catalog stay, without a name.

    If the name is taken, it is pointed at the new files in one step; the old ones
    stay for readers that listed them before. The number of buckets then stays
    what it was."""
    spark = catalog.sparkSession
    taken = spark.catalog.tableExists(name)
    if taken:
        details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        buckets = int(details["Num Buckets"])
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    namespace = name.rsplit(".", 1)[0] if "." in name else None
    if namespace:
        ensure_namespace(spark, namespace)
    unchecked = f"{name}_{uuid.uuid4().hex[:10]}"
    (catalog.select(*COLUMNS).repartition(n, "track_id").write.bucketBy(n, "track_id").sortBy("track_id")
     .option("path", path).saveAsTable(unchecked))
    try:
        quality.require_unique_ids(spark.table(unchecked))
    except quality.CatalogError:
        spark.sql(f"DROP TABLE {unchecked}")
        raise
    if taken:
        spark.sql(f"DROP TABLE {unchecked}")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"ALTER TABLE {unchecked} RENAME TO {name}")
    return spark.table(name)
