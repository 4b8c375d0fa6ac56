"""Working tables and files of a run, in the folder the whole cluster shares.

Intermediate results are written once and read back, so a lost executor costs a
re-read, never a recomputation of earlier steps.  Every run writes below a folder
of its own, ``<checkpoint folder>/aerolens/llm/<run>``.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from aerolens.workspace import checkpoint_root


class RunFolder:
    """A new folder for one run's tables and files."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{checkpoint_root(spark).rstrip('/')}/aerolens/llm/{job}-{uuid.uuid4().hex[:12]}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write a DataFrame as Parquet and return it as read from there."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def files(self, name: str) -> str:
        """The URI of a subfolder for files that tasks write themselves."""
        return f"{self.path}/{name}"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder URI, usable inside tasks."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))  # Spark names S3 by a scheme of its own
