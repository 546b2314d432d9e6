"""Object-store style output written by executors.

Tasks that hold a clustered group write its object straight to the final
name (and an MD5 sidecar beside it). File systems are reached with
``pyarrow.fs`` (local, HDFS, S3, GCS URIs), so no byte passes through the
Spark driver.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.session import ship_python_code


# A first character that hides a file from Spark's readers.
HIDDEN = re.compile(r"^[._]")


def sidecar_text(md5_hex: str, file_name: str) -> str:
    """Sidecar content: digest, two spaces, base name, newline."""
    return f"{md5_hex}  {file_name}\n"


def sidecar_column(md5_hex: Column, file_name: Column) -> Column:
    return F.concat(md5_hex, F.lit("  "), file_name, F.lit("\n"))


def filesystem(root: str):
    """File system and base path of a folder, given as a path or as Spark writes URIs."""
    from pyarrow import fs as pafs

    root = re.sub(r"^s3[an]://", "s3://", root)
    if root.startswith("file:"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def object_path(base: str, name: str) -> str:
    """Where the object ``name`` lies under ``base``.

    Names come from message ids. Parts that a file system would drop or follow
    upwards and those that Spark would take for hidden files are written in
    escaped form, and so is ``%``: every object stays inside its folder, and
    different names never share a place.
    """
    parts = [HIDDEN.sub(lambda m: f"%{ord(m[0]):X}", part.replace("%", "%25")) or "%" for part in name.split("/")]
    return "/".join([base.rstrip("/"), *parts])


def object_place(name: Column) -> Column:
    """``object_path`` without its base, as a column expression."""

    def escaped(part: Column) -> Column:
        part = F.replace(part, F.lit("%"), F.lit("%25"))
        rest = F.substring(part, 2, 1 << 30)
        return F.when(part == "", "%").when(part.startswith("."), F.concat(F.lit("%2E"), rest)).when(part.startswith("_"), F.concat(F.lit("%5F"), rest)).otherwise(part)

    return F.array_join(F.transform(F.split(name, "/"), escaped), "/")


def put(fs, path: str, data: bytes, tags: dict[str, str] | None = None) -> None:
    """Write an object whole or not at all, with its tags where the store keeps any.

    Object stores show an object once it is complete. On file systems it is
    written under another name and moved.
    """
    if fs.type_name in ("s3", "gcs", "abfs"):
        fs.create_dir(posixpath.dirname(path), recursive=True)
        with fs.open_output_stream(path, metadata=tags) as out:
            out.write(data)
        return
    part = f"{path}.{uuid.uuid4().hex}.part"
    try:
        out = fs.open_output_stream(part)
    except FileNotFoundError:  # most objects join others in a folder, so it is made only when missing
        fs.create_dir(posixpath.dirname(path), recursive=True)
        out = fs.open_output_stream(part)
    with out:
        out.write(data)
    fs.move(part, path)


def write_texts(texts: DataFrame, dest_root: str) -> DataFrame:
    """Write ``text`` (string) to ``dest_root/<object_name>`` from executors.

    Returns (object_name, size) per file written.
    """

    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(dest_root)
        for pdf in batches:
            out = []
            for name, text in zip(pdf["object_name"], pdf["text"]):
                data = text.encode("utf-8")
                put(fs, object_path(base, name), data)
                out.append((name, len(data)))
            yield pd.DataFrame(out, columns=["object_name", "size"])

    ship_python_code()
    return texts.select("object_name", "text").mapInPandas(write_partition, "object_name string, size long")
