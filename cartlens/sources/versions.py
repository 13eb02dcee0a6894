"""Publishing a store of several tables in one step.

Every write goes to a new folder under the store's root.  A small note that
names this folder comes last; readers follow the newest note.  A write that
breaks off leaves no note, so it is never read, and a reader never meets
tables of two writes.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession

from cartlens.sources.stores import path_exists


def new_version(root: str) -> str:
    """A folder for the next version of the store; folders sort by the time of writing."""
    return f"{root.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, folder: str) -> None:
    """Make ``folder``, made by ``new_version``, what readers of the store find."""
    name = folder.rsplit("/", 1)[1]
    spark.createDataFrame([(json.dumps({"version": name}),)], "value string").coalesce(1).write.text(f"{root.rstrip('/')}/_published/{name}")


def published(spark: SparkSession, root: str) -> str:
    """The newest published folder of a store; ``root`` itself if it holds plain tables."""
    notes = f"{root.rstrip('/')}/_published"
    if not path_exists(spark, notes):
        return root
    newest = spark.read.option("recursiveFileLookup", "true").schema("version string").json(notes).agg({"version": "max"}).first()[0]
    return f"{root.rstrip('/')}/{newest}" if newest else root
