"""File operations that Spark's readers and writers do not provide.

They use the session's Hadoop file system, so they work wherever Spark can write.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a shared file system. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_names: set[str] = set()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified_path(self) -> str:
        """Return the fully qualified path, with scheme and host, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path_class(self.path)).toString()

    def _hadoop_path(self, name: str):
        return self._path_class(self.path_of(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted non-hidden entries of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def new_name(self, prefix: str) -> str:
        """Generate a unique name with the given prefix."""
        name = f"{prefix}{uuid4().hex}"
        self._own_names.add(name)
        return name

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Only names generated by this instance's ``new_name`` can be deleted."""
        if name not in self._own_names:
            raise PermissionError(f"{self.path_of(name)} was not made by this run")
        self._fs.delete(self._hadoop_path(name), True)

    def rename(self, source: str, target: str) -> None:
        """Rename an entry. The target must not already exist."""
        destination = self._hadoop_path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._hadoop_path(source), destination
        ):
            raise FileExistsError(
                f"cannot move {self.path_of(source)} to {self.path_of(target)}"
            )

    def move_into(self, source: str, target: str) -> None:
        """Move an entry if it exists. If the target directory already exists, move the source's files into it."""
        if self.exists(target):
            for name in self.names_in(source):
                self.rename(f"{source}/{name}", f"{target}/{name}")
        elif self.exists(source):
            self.rename(source, target)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = self.new_name("_draft-")
        stream = self._fs.create(self._hadoop_path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
