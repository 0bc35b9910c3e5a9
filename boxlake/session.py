"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "boxlake", checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for these jobs.

    Adaptive execution stays on so that joins against small per-class or
    per-group tables become broadcasts once their real size is known, and
    skewed shuffle partitions are split at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Jobs that cut lineage, stage files or keep streaming state write below it.
    In local mode every executor shares the machine, so a fresh folder under
    the system temporary directory is set when nothing is configured; on a
    cluster the setting is required.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    if spark.sparkContext.master.startswith("local"):
        import tempfile
        path = tempfile.mkdtemp(prefix="boxlake-")
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir() or path
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder below the shared checkpoint folder for one job run."""
    import uuid
    return f"{shared_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def boxlake_session(df) -> SparkSession:
    """The session a DataFrame belongs to."""
    return df.sparkSession


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers that run its Arrow functions.

    Functions handed to ``mapInPandas``/``applyInPandas`` are pickled by
    reference to their module. In local mode the package folder is put on
    the workers' ``PYTHONPATH``; on a cluster a zip of the package is written
    to the shared folder once per application and added with ``addPyFile``
    (unless the package is already installed on the executors).
    """
    import os

    import boxlake

    sc = spark.sparkContext
    root = os.path.dirname(os.path.dirname(os.path.abspath(boxlake.__file__)))
    if sc.master.startswith("local"):
        parts = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
        if root not in parts:
            sc.environment["PYTHONPATH"] = os.pathsep.join([root, *parts])
        return
    if sc.getConf().get("spark.boxlake.shipped", "false") == "true" or getattr(sc, "_boxlake_zip", None):
        return
    import io
    import zipfile
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for folder, _, files in os.walk(os.path.join(root, "boxlake")):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, root))
    target = f"{work_folder(spark, 'pkg')}/boxlake.zip"
    jvm_path = sc._jvm.org.apache.hadoop.fs.Path(target)
    out = jvm_path.getFileSystem(sc._jsc.hadoopConfiguration()).create(jvm_path)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    sc._boxlake_zip = target
