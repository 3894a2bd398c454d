"""Models that store their parameters as DataFrames, so they can exceed one machine's memory."""

import posixpath
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from tidelex.support.files import Location


@dataclass(frozen=True)
class TableModel:
    """A dataclass of DataFrames, saved as one Parquet directory per field."""

    def save(self, path: str):
        """Save the model to a new directory and return the reloaded model."""
        tables = {field.name: getattr(self, field.name) for field in fields(self)}
        spark = next(iter(tables.values())).sparkSession
        Location(spark, path).require_absent()
        for name, table in tables.items():
            table.write.parquet(posixpath.join(path, name))
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        """Load a saved model."""
        return cls(
            *(
                spark.read.parquet(posixpath.join(path, field.name))
                for field in fields(cls)
            )
        )
