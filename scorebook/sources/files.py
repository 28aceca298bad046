"""Small driver-side steps on a shared folder: listing it, and creating a file only where none exists."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class SharedFiles:
    """Files of any Hadoop-compatible file system, reached through the session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str) -> tuple:
        target = self._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self._conf), target

    def exists(self, path: str) -> bool:
        fs, target = self._at(path)
        return bool(fs.exists(target))

    def names(self, folder: str) -> list[str]:
        """Names in a folder, sorted; none if it does not exist. Drafts and other hidden files are left out."""
        fs, target = self._at(folder)
        if not fs.exists(target):
            return []
        return sorted(n for s in fs.listStatus(target) if not (n := s.getPath().getName()).startswith((".", "_")))

    def read(self, path: str) -> str:
        fs, target = self._at(path)
        stream = fs.open(target)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def age(self, path: str) -> float:
        """Seconds since the file was written, by this machine's clock."""
        fs, target = self._at(path)
        return (self._jvm.java.lang.System.currentTimeMillis() - fs.getFileStatus(target).getModificationTime()) / 1000

    def claim(self, path: str, text: str) -> bool:
        """Create a file with its whole text in one step; False, and nothing changed, if it exists.

        The text goes to a hidden draft first, which then takes the name.
        Distributed file systems don't rename over an existing file; a local
        one does, so there the name is given by a hard link.
        """
        fs, target = self._at(path)
        fs.mkdirs(target.getParent())
        if fs.getUri().getScheme() == "file":
            name = target.toUri().getPath()
            draft = f"{os.path.dirname(name)}/.{uuid.uuid4().hex}"
            with open(draft, "w", encoding="utf-8") as out:
                out.write(text)
            try:
                os.link(draft, name)
            except FileExistsError:
                return False
            finally:
                os.remove(draft)
            return True
        draft = self._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        claimed = bool(fs.rename(draft, target))
        if not claimed:
            fs.delete(draft, False)
        return claimed

    def data_files(self, path: str) -> list[int]:
        """Sizes of the data files in a folder, or of the file itself."""
        fs, target = self._at(path)
        found, files = [], fs.listFiles(target, True)
        while files.hasNext():
            status = files.next()
            if not status.getPath().getName().startswith((".", "_")):
                found.append(int(status.getLen()))
        return found

    def remove(self, folder: str) -> None:
        fs, target = self._at(folder)
        fs.delete(target, True)
