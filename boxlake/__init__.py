"""boxlake: object-detection dataset profiling and detector evaluation on Spark.

Every public function maps DataFrames to DataFrames (``operators``), reads
or writes tables and files (``sources``), supplies column expressions and
skew-safe helpers (``functions``), or wires operators into whole jobs over a
folder of tables (``plans``, ``streaming``).
"""

__version__ = "0.1.0"
