"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "result_sites": "site_id bigint, base_url string",
    "page_fetches": (
        "fetch_id bigint, url string, host_name string, fetched_at timestamp_ntz, "
        "http_status int, html string"
    ),
    "result_files": "file_id bigint, site_id bigint, kind string, csv_bytes binary",
    "quali_results": (
        "row_id bigint, race string, season int, pos string, car_number int, driver string, "
        "team string, q1 string, q2 string, q3 string, laps int, scraped_at timestamp_ntz"
    ),
    "race_results": (
        "row_id bigint, race string, season int, pos string, car_number int, driver string, "
        "team string, laps int, race_time string, points double, scraped_at timestamp_ntz"
    ),
    "team_aliases": "raw_name string, standard_name string",
    "race_tips": (
        "tipster string, race string, season int, driver string, score double, "
        "issued_at timestamp_ntz"
    ),
    "pages": "page_id bigint, url string, html string",
}


@dataclass(frozen=True)
class Tables:
    """Reader for input tables stored as ``<folder>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def sites(self) -> DataFrame:
        return self.read("result_sites")

    @property
    def fetches(self) -> DataFrame:
        return self.read("page_fetches")

    @property
    def files(self) -> DataFrame:
        return self.read("result_files")

    @property
    def quali(self) -> DataFrame:
        return self.read("quali_results")

    @property
    def race(self) -> DataFrame:
        return self.read("race_results")

    @property
    def aliases(self) -> DataFrame:
        return self.read("team_aliases")

    @property
    def tips(self) -> DataFrame:
        return self.read("race_tips")

    @property
    def web_pages(self) -> DataFrame:
        return self.read("pages")


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core before parsing.

    Pages and files compress so well that a small scan can put minutes of parsing into one task.
    Scans that already have enough partitions, as large ones do, are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )
