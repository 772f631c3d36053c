"""Basic file operations on any Hadoop-compatible file system (local, HDFS, S3, GCS, ...)."""

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of the subfolder's direct children, or [] if it is missing."""
        if not self.exists(subfolder):
            return []
        entries = self._files.listStatus(self._at(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def create_folder(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on folders created by the current job."""
        self._files.delete(self._at(""), True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Write a new file. Fails if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def publish(self, temp_name: str, final_name: str) -> None:
        """Rename a fully written temporary file or folder. Fails if `final_name` already exists."""
        if self.exists(final_name) or not self._files.rename(
            self._at(temp_name), self._at(final_name)
        ):
            raise FileExistsError(f"{self.path}/{final_name}")
