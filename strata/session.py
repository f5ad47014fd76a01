"""Where a job keeps its tables and checkpoints.

Tables, checkpoints and versioned datasets must live in storage that every
executor can reach. The cluster names that place in ``spark.checkpoint.dir``;
this module reads it from the session and hands out fresh folders below it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder the session names for checkpoints.

    The value comes from ``spark.checkpoint.dir`` (session or Spark conf) or
    from a checkpoint directory already set on the SparkContext. On a local
    master with nothing set, a fresh temporary folder is created and
    registered, which suits tests and single-machine runs. On a cluster with
    nothing set this raises, because a machine-local folder would not be
    visible to executors.
    """
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="strata-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(_CONF_KEY, root)
        return root
    raise ValueError(
        f"{_CONF_KEY} is not set; point it at shared storage (for example an "
        "object-store or HDFS folder) so tables and checkpoints survive "
        "executor loss"
    )


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root for one job run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_token() -> str:
    """A short token that keeps catalog names of concurrent runs apart."""
    return uuid.uuid4().hex[:8]


def safe_identifier(text: str) -> str:
    """Turn free text into a catalog identifier (letters, digits, underscore)."""
    ident = re.sub(r"[^0-9A-Za-z_]", "_", text)
    if not ident or ident[0].isdigit():
        ident = "t_" + ident
    return ident.lower()
