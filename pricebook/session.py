"""Where jobs keep checkpoints and written outputs.

On a cluster both live in the shared, reliable folder that the cluster names
in ``spark.checkpoint.dir``; outputs may be sent elsewhere with
``pricebook.output.dir``. Only a local-mode session (a single machine, as in
tests) that sets neither gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
OUTPUT_DIR_CONF = "pricebook.output.dir"


class CheckpointDirUnset(RuntimeError):
    """Raised on a cluster session that names no shared checkpoint folder."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not folder and sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise CheckpointDirUnset(
                f"set {CHECKPOINT_DIR_CONF} to a shared folder: jobs cut lineage and "
                "write outputs there"
            )
        folder = tempfile.mkdtemp(prefix="catalogue-")
        spark.conf.set(CHECKPOINT_DIR_CONF, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder or sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs create their output folders.

    Its own name does not hold the word ``price``, which would mark all files in it as price files.
    """
    folder = spark.conf.get(OUTPUT_DIR_CONF, None)
    if folder:
        return folder
    return os.path.join(checkpoint_dir(spark).rstrip("/"), "catalogue-output")
