"""Declared schemas and readers for the raw input tables.

Each table is a Parquet dataset ``<tables_dir>/<name>.parquet`` (a file or a
folder of part files). Schemas are declared rather than inferred so that a
scan never costs an extra pass and column order is stable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUTHOR_TYPE = (
    "struct<id:bigint,screen_name:string,name:string,location:string,description:string,"
    "favorites:bigint,followers:bigint,friends:bigint,statuses:bigint>"
)

SCHEMAS = {
    "weblog_lines": "log_file string, line_no bigint, line string",
    "account_files": "path string, content string",
    "device_lines": "device_file string, line_no bigint, line string",
    "activation_files": "path string, content string",
    "posts": (
        "id bigint, created_at timestamp, collected_at timestamp, lang string, is_retweet boolean, "
        "text string, hashtags array<string>, media array<string>, urls array<string>, "
        f"mentions array<string>, favorite_count bigint, retweet_count bigint, author {AUTHOR_TYPE}"
    ),
    "profile_requests": "request_id bigint, requested_at timestamp, ref string",
    "vector_lines": "line_no bigint, line string",
    "trait_terms": "term string, category int",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_posts_before(spark: SparkSession, tables_dir: str, before: dt.datetime | None = None) -> DataFrame:
    """Collected posts, or those collected before a time."""
    posts = read_table(spark, tables_dir, "posts")
    return posts if before is None else posts.where(F.col("collected_at") < F.lit(before))


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one raw table as a file stream.

    New part files dropped into the table are picked up by later micro-batches;
    ``files_per_batch`` bounds each batch; without it a batch takes all new files. The folder is scanned with a name
    filter, so a table stored as a single file streams as well as a folder of
    part files does.
    """
    reader = spark.readStream.format("parquet").schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(tables_dir, name)
    if _is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(tables_dir.rstrip("/"))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
