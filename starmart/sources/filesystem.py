"""File system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around a location's Hadoop file system, supporting any URI Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> int:
        """Return the modification time in milliseconds since the Unix epoch."""
        return self._files.getFileStatus(self._path(path)).getModificationTime()

    def move(self, src: str, dst: str) -> None:
        """Move a file or folder. The destination must not exist."""
        self._files.mkdirs(self._path(dst).getParent())
        if self.exists(dst) or not self._files.rename(self._path(src), self._path(dst)):
            raise OSError(f"{src} could not be moved to {dst}")

    def last_name(self, pattern: str) -> str | None:
        """Return the file name that sorts last among the glob matches, or None if none match."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` rather than overwrite."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            self._files.delete(temp_path, False)
            raise FileExistsError(path)


class FolderAllocator(FileSystem):
    """Allocates uniquely named folders and tracks them, so cleanup deletes only its own."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._parent = parent
        self._made: list[str] = []

    def new(self, prefix: str) -> str:
        """Allocate a unique folder path under `prefix`, relative to the parent."""
        relative_path = f"{prefix}/{uuid4().hex}"
        self._made.append(relative_path)
        return relative_path

    def discard(self) -> None:
        """Delete all folders allocated so far."""
        while self._made:
            self._files.delete(self._path(f"{self._parent}/{self._made.pop()}"), True)
