"""Tables range-partitioned by site, so queries for a few sites can skip most other data.

Data skipping works at two levels. An index maps sites to files, so other files are not even listed.
Within a file, rows are sorted by site, so Parquet statistics prune most pages for a short list of
sites. A longer list is split into batches of adjacent site IDs, each with a separate scan of its
own files.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list

from waymark.operators.joins import union_all
from waymark.storage import folders

MAX_PUSHDOWN_SITES = 256
MAX_SCANS = 64
# Above this threshold, Spark pushes down only an IN list's min/max range, which prunes very little.
SITE_FILTER_PUSHDOWN_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_SITES)
}


@dataclass(frozen=True)
class ClusteringConfig:
    """File and page sizes for data skipping. Smaller values make partial builds cheaper."""

    rows_per_file: int = 1_000_000
    rows_per_page: int = 2_000

    def write_options(self) -> dict[str, int]:
        """Return the options for Spark's Parquet writer."""
        return {
            "maxRecordsPerFile": self.rows_per_file,
            "parquet.page.row.count.limit": self.rows_per_page,
        }


def partition_by_site_range(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition and sort for writing. Ranges are evenly sized, so a skewed site spans many."""
    return df.repartitionByRange("site_id", *sort_columns).sortWithinPartitions(
        "site_id", *sort_columns
    )


class SiteIndex:
    """A site-to-file index for the Parquet folder at `path`, which must be immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._index = f"{path}/_index/sites"

    def build(self) -> None:
        """Write the index, with one row per site and file. Only the `site_id` column is scanned."""
        site_ids = self._spark.read.schema("site_id long").parquet(self._path)
        index = site_ids.select("site_id", "_metadata.file_name").distinct()
        writer = index.sortWithinPartitions("site_id").write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._index
        )

    def exists(self) -> bool:
        """Return whether the folder has a complete index."""
        return folders.exists(self._spark, f"{self._index}/_SUCCESS")

    def read(self, schema: str, sites: DataFrame) -> DataFrame:
        """Read all rows for `sites`.

        If there are too many sites to push down, their files are read in full, so the result may
        include other sites.
        """

        def scan_files(file_names: Iterable[str]) -> DataFrame:
            paths = sorted({f"{self._path}/{name}" for name in file_names})
            return self._spark.read.schema(schema).parquet(*paths)

        index = self._spark.read.schema("site_id long, file_name string").parquet(
            self._index
        )
        site_files = index.join(sites, "site_id", "left_semi")
        max_sites = MAX_SCANS * MAX_PUSHDOWN_SITES
        files_by_site = dict(
            site_files.groupBy("site_id")
            .agg(collect_list("file_name"))
            .take(max_sites + 1)
        )
        if not files_by_site:
            return scan_files([])
        if len(files_by_site) > max_sites:
            return scan_files(
                name for (name,) in site_files.select("file_name").distinct().collect()
            )
        return union_all(
            scan_files(chain(*map(files_by_site.get, site_ids))).where(
                f"site_id IN ({', '.join(map(str, site_ids))})"
            )
            for site_ids in batched(sorted(files_by_site), MAX_PUSHDOWN_SITES)
        )


def push_down_site_filter(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Filter a scan by `sites` if there are few enough of them for Parquet predicate pushdown."""
    site_ids = [
        site_id for (site_id,) in sites.select("site_id").take(MAX_PUSHDOWN_SITES + 1)
    ]
    return (
        df
        if len(site_ids) > MAX_PUSHDOWN_SITES
        else df.where(col("site_id").isin(site_ids))
    )
