"""File operations on any file system that Spark can access: HDFS, object stores or local disk."""

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


class Folder:
    """A Hadoop FileSystem wrapper that resolves paths relative to a base folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that do not know Spark's default file system."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def _entry(self, name: str):
        return self._hadoop_path(join_path(self.path, name))

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._entry(name))

    def list(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target = self._entry(new_name)
        self._files.mkdirs(target.getParent())
        if self.exists(new_name) or not self._files.rename(self._entry(name), target):
            raise FileExistsError(
                f"cannot move {name} to {join_path(self.path, new_name)}"
            )

    def delete(self, name: str) -> None:
        """Delete a file or folder recursively."""
        self._files.delete(self._entry(name), True)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
