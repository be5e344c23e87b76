"""Hadoop file system operations that Spark's readers and writers do not provide."""

import tempfile
import uuid
from itertools import accumulate

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_TEXT_FILE = "content"


class Folder:
    """A folder on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)
        self.path: str = self._location.toString()

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._files.exists(self._child(name))

    def holds_any(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._files.globStatus(self._child(pattern)))

    def find(self, pattern: str) -> list[str]:
        """Return the paths of the entries that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._child(pattern)) or []
        ]

    def leaves(self, pattern: str) -> list[str]:
        """Like :meth:`find`, but expand each partitioned folder into its leaf partitions."""
        matches = self.find(pattern)
        leaf_partitions = self.leaves(f"{pattern}/*=*") if matches else []
        partitioned_paths = set().union(*map(enclosing, leaf_partitions))
        return [
            path for path in matches if path not in partitioned_paths
        ] + leaf_partitions

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        """Read the text that :meth:`create_text` stored under ``name``."""
        stream = self._files.open(self._child(f"{name}/{_TEXT_FILE}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically store a short text under ``name``. Return False if the name already exists.

        The text is staged in its own folder. Renaming a file may overwrite the target, but renaming a
        folder onto an existing one only nests it inside, so exactly one of two concurrent writers succeeds.
        """
        staging_name = f"_draft-{generate_unique_name()}"
        stream = self._files.create(self._child(f"{staging_name}/{_TEXT_FILE}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(self._child(staging_name), self._child(name)):
            raise OSError(f"could not create {self.path}/{name}")
        return not self.holds(f"{name}/{staging_name}")

    def make_temporary(
        self, prefix: str, outlast_a_stop: bool = False
    ) -> "TemporaryFolder":
        """Create a uniquely named subfolder, deleted on application exit unless ``outlast_a_stop`` is set."""
        location = self._child(f"{prefix}-{generate_unique_name()}")
        self._files.mkdirs(location)
        if not outlast_a_stop:
            self._files.deleteOnExit(location)
        return TemporaryFolder(self._files, location)


class TemporaryFolder:
    """A folder created by :meth:`Folder.make_temporary`. This library never deletes any other folder."""

    def __init__(self, fs, location):
        self._files = fs
        self._location = location
        self.path: str = location.toString()

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


def enclosing(path: str) -> set[str]:
    """Return ``path`` and all of its ancestors."""
    return set(accumulate(path.split("/"), "{}/{}".format))


def decode_file_path(uri: Column) -> Column:
    """Decode a percent-encoded ``_metadata.file_path`` URI into the format used by ``Folder.path``."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^([^:/]+):///", "$1:/"
    )


def generate_unique_name() -> str:
    """Generate a name that is unique across runs."""
    return uuid.uuid4().hex


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder; on a cluster that would be lost with its machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollvault-"))
    return sc.getCheckpointDir()
