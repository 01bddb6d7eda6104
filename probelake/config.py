"""Constants and session helpers shared by every job.

All calendar logic of the library is defined in UTC, and every job writes
its output below a shared working folder.  The working folder is the one the
cluster names in ``spark.checkpoint.dir``; only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# The five network tests that the lake loads, in the order of the load config.
TESTS = (
    "http_requests",
    "meek_fronted_requests_test",
    "psiphon",
    "tor",
    "vanilla_tor",
)

# Country code of probes whose country is unknown.
UNKNOWN_COUNTRY = "ZZ"

# Network code of probes whose network is unknown.
UNKNOWN_NETWORK = "AS0"

# Encoding the raw report files are read with; UTF-8 text shows as Latin-1.
DEFAULT_ENCODING = "ISO-8859-1"

# Largest number of rows a side of a join may have to be broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and make sure adaptive execution is on.

    Timestamps without a zone in the raw files are UTC, and every calendar
    part the lake stores is a UTC part, so jobs must not follow the host zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for lakes, checkpoints and staging tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  A local session
    without the setting gets a new temporary folder, which is then also set as
    the checkpoint folder; a cluster session without it is an error, because
    a machine-local folder is not visible to the executors.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "probelake writes its lakes and staging tables there"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="probelake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the working folder for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
