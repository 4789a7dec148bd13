"""Output paths and writers for job reports and models."""

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime.session import map_concurrently
from fitloom.runtime.storage import new_scratch_path, list_names


class Outputs:
    """A job's output folder. Writing to an existing path fails; nothing is ever overwritten."""

    def __init__(self, spark: SparkSession, folder: str | None, job_name: str):
        self._spark = spark
        self.folder = folder or new_scratch_path(spark, job_name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def unused_path(self, name: str) -> str:
        """Return the path for ``name``, adding a suffix (``-2``, ``-3``, ...) if earlier runs already used it."""
        n_existing = sum(
            entry.partition("-")[0] == name
            for entry in list_names(self._spark, self.folder)
        )
        return self.path(f"{name}-{n_existing + 1}" if n_existing else name)

    def for_this_run(self) -> "Outputs":
        """Return outputs in a new ``final`` subfolder, since a resumed job's earlier run may have left partial writes."""
        return Outputs(self._spark, self.unused_path("final"), "final")

    def write(self, **artifacts: DataFrame | MLWritable) -> None:
        """Write DataFrames as Parquet and save fitted stages concurrently."""

        def write_artifact(name: str) -> None:
            if isinstance(artifacts[name], DataFrame):
                artifacts[name].write.parquet(self.path(name))
            else:
                artifacts[name].save(self.path(name))

        map_concurrently(self._spark, write_artifact, artifacts)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and read it back, so that downstream steps do not recompute it."""
        df.write.parquet(self.path(name))
        return self._spark.read.schema(df.schema).parquet(self.path(name))
