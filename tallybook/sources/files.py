"""File readers for landing folders and report folders, and a small helper
for the Hadoop file system that Spark itself writes through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark's built-in Avro file format, addressed by class name: the short name
# "avro" needs the external spark-avro package, the class itself ships with Spark.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",",
             quote: str = '"', recursive: bool = False) -> DataFrame:
    """A CSV folder with a header; typed by `schema`, else every column a string."""
    reader = spark.read.option("header", "true").option("sep", sep).option("quote", quote)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_avro(spark: SparkSession, path: str, schema: str | None = None,
              recursive: bool = True) -> DataFrame:
    reader = spark.read.format(AVRO_FORMAT).option("recursiveFileLookup", str(recursive).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


class FileSystem:
    """Listing and existence checks on the file system behind a path (local,
    HDFS or an object store), through the Hadoop client Spark already uses."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._root = self._Path(path)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [st.getPath().getName() for st in self._fs.listStatus(p)]

    def files(self, path: str) -> list[str]:
        """All data files under `path`, folders within included, relative to it. Names that
        begin with a dot or an underscore are markers, not data."""
        root = self._fs.makeQualified(self._Path(path)).toString().rstrip("/") + "/"
        if not self.exists(path):
            return []
        # Folder by folder: a recursive listing also asks where each file's blocks lie, which is slow.
        found, folders = [], [self._Path(path)]
        while folders:
            for status in self._fs.listStatus(folders.pop()):
                name = status.getPath().toString().removeprefix(root)
                if status.isDirectory():
                    folders.append(status.getPath())
                elif not name.rsplit("/", 1)[-1].startswith((".", "_")):
                    found.append(name)
        return sorted(found)

    def move(self, source: str, target: str) -> None:
        to = self._Path(target)
        self._fs.mkdirs(to.getParent())
        if not self._fs.rename(self._Path(source), to):
            raise OSError(f"cannot move {source} to {target}")
