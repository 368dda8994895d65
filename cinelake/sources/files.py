"""Small files and folder listings on any file system that Spark reaches, without a Spark job."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedFiles:
    """File operations of the driver, through the file systems Spark is configured with."""

    def __init__(self, spark: SparkSession) -> None:
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str) -> tuple[JavaObject, JavaObject]:
        where = self.jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.conf), where

    def names(self, folder: str) -> list[str]:
        """Names in a folder, sorted; none if the folder is missing."""
        system, where = self._at(folder)
        try:
            return sorted(status.getPath().getName() for status in system.listStatus(where))
        except Py4JJavaError as error:
            if "FileNotFoundException" in error.java_exception.getClass().getName():
                return []
            raise

    def read(self, path: str) -> str:
        system, where = self._at(path)
        stream = system.open(where)
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, path: str, text: str) -> None:
        """Write a new file, which appears whole under its name."""
        folder, name = path.rsplit("/", 1)
        system, hidden = self._at(f"{folder}/_{uuid.uuid4().hex}")
        stream = system.create(hidden)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not system.rename(hidden, self._at(path)[1]):
            raise FileExistsError(path)

    def remove(self, path: str) -> None:
        """Remove a file or folder with all it holds; callers pass only what this run has made."""
        system, where = self._at(path)
        system.delete(where, True)
