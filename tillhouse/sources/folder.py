"""File system operations that Spark's readers and writers don't provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._uri = spark._jvm.java.net.URI
        path = self._hadoop_path(location)
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)
        self._own: set[str] = set()
        self.location: str = self._path.toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, name: str) -> list[str]:
        """List the names of the entries in a subfolder."""
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(name))
        ]

    def describe(self, url: str) -> tuple[str, int]:
        """Return a file's path relative to this folder and its modification time in ms."""
        status = self._files.getFileStatus(self._hadoop_path(self._uri(url)))
        name = self._files.makeQualified(status.getPath()).toString()[
            len(self.location) + 1 :
        ]
        return name, status.getModificationTime()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file; an existing one is never overwritten."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename an entry unless the target exists, and return whether it succeeded."""
        return not self.exists(new_name) and self._files.rename(
            self._child(name), self._child(new_name)
        )

    def make_temporary(self, name: str) -> None:
        """Create a new subfolder that is deleted when the application exits."""
        if self.exists(name) or not self._files.mkdirs(self._child(name)):
            raise FileExistsError(f"{self.location}/{name}")
        self._files.deleteOnExit(self._child(name))

    def remove_temporary(self, name: str) -> None:
        """Delete a subfolder only if ``make_temporary`` created it in this application."""
        if self._files.cancelDeleteOnExit(self._child(name)):
            self._files.delete(self._child(name), True)

    def new_name(self, parent: str) -> str:
        """Generate a unique path under ``parent`` that ``remove_own`` is allowed to delete."""
        name = f"{parent}/{uuid4().hex}"
        self._own.add(name)
        return name

    def remove_own(self, name: str) -> None:
        """Delete a path generated by this instance's ``new_name``, or a direct child of one."""
        if self._own.isdisjoint([name, name.rpartition("/")[0]]) or name.endswith(
            "/.."
        ):
            raise PermissionError(f"{self.location}/{name} wasn't made by this job")
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)
