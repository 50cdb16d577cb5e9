"""Access the cluster's file system through the same Hadoop API that Spark uses for writes."""

from __future__ import annotations

import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path. Use `location / "name"` to build a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def read_text(self) -> str:
        """Read a small file into a string."""
        file_system, path = self.resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file using `write_bytes`."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file by renaming a staging file, so readers never see a partial write."""
        file_system, path = self.resolve()
        sc = self.spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        staging_path = hadoop.Path(path.getParent(), f"_pending-{uuid.uuid4().hex}")
        with closing(file_system.create(staging_path, False)) as stream:
            stream.write(content)
        options = sc._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(staging_path, path, options)

    def rename_to(self, target: Location) -> None:
        """Rename this directory to `target`, which must not already exist."""
        file_system, path = self.resolve()
        if target.exists() or not file_system.rename(path, target.resolve()[1]):
            raise OSError(
                f"Could not rename {self.path} to {target.path}; is another job writing there?"
            )

    def resolve(self):
        """Return the Hadoop FileSystem and Path objects for this location."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
