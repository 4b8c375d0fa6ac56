"""Where jobs that write keep their tables, progress logs and checkpoints.

On a cluster this is the shared folder named by ``spark.checkpoint.dir`` (or the
one set with ``SparkContext.setCheckpointDir``).  It must be reachable from every
executor and outlive the session, so there is no fallback when none is configured.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The configured checkpoint folder, stable across application restarts."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root and sc.getCheckpointDir():
        # setCheckpointDir adds a per-application subfolder; keep the stable parent.
        root = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach and that outlives the session")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


NAMESPACE_KEY = "aerolens.namespace"


def job_dir(spark: SparkSession, job: str, source: str, *params: object) -> str:
    """A stable folder for one job over one source, under the checkpoint root.

    The folder is ``<root>/aerolens/<namespace>/<job>/<fingerprint>``.  The
    fingerprint covers the source and the job's parameters, so a job defined
    differently (another lateness allowance, say) never resumes a checkpoint it
    cannot use.  The namespace comes from the session setting
    ``aerolens.namespace`` (default ``default``) and keeps environments such as
    production and test runs apart under one shared checkpoint folder.
    """
    namespace = spark.conf.get(NAMESPACE_KEY, "default")
    key = "\x1f".join([source, *map(repr, params)])
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "aerolens", namespace, job, digest)
