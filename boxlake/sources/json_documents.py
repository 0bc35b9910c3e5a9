"""Large JSON documents: written from sorted parts, and read record by record.

COCO tools load one JSON document per split and one JSON array per model. Spark
sorts the records and writes them as many part files, one record a line. One task
per document then streams its parts into the document, so no task ever holds
more than a few megabytes of it. Reading streams likewise, a record at a time.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from boxlake.session import ship_package, work_folder

CHUNK = 1 << 20
_BLANK = re.compile(r"[ \t\r\n]*")


def full_path(spark: SparkSession, path: str) -> str:
    """The path with the scheme of the cluster's default file system, if it has none."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(jvm_path).toString()


def open_store(path: str):
    """Arrow's file system of a path, and the path within it."""
    from pyarrow import fs
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _part_files(spark: SparkSession, folder: str) -> dict[tuple[str, str], list[str]]:
    """Part files of each (document, section), in the order of their rows."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    listing = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
    found: dict[tuple[str, str], list[tuple[int, str]]] = {}
    while listing.hasNext():
        path = listing.next().getPath()
        part = re.match(r"part-(\d+)", path.getName())
        if part:
            keys = tuple(unquote(p.getName()).split("=", 1)[1] for p in (path.getParent().getParent(), path.getParent()))
            found.setdefault(keys, []).append((int(part[1]), path.toString()))
    return {keys: [path for _, path in sorted(paths)] for keys, paths in found.items()}


def _join(rows):
    for pdf in rows:
        for target, pieces in zip(pdf["target"], pdf["pieces"], strict=True):
            store, path = open_store(target)
            store.create_dir(path.rsplit("/", 1)[0], recursive=True)
            with store.open_output_stream(path) as out:
                for text, parts in json.loads(pieces):
                    out.write(text.encode())
                    ended = b""  # a line end is written as a comma once another record follows
                    for part in parts:
                        source, name = open_store(part)
                        with source.open_input_stream(name) as lines:
                            while chunk := lines.read(CHUNK):
                                chunk = ended + chunk
                                ended = b"\n" if chunk.endswith(b"\n") else b""
                                out.write(chunk[:len(chunk) - len(ended)].replace(b"\n", b",\n"))
        yield pdf[["target"]]


def write_documents(records: DataFrame, order: Sequence[str], documents: dict[str, tuple[str, Sequence[tuple[str, str]]]]
                    ) -> None:
    """Write JSON documents whose arrays hold records in a given order.

    ``records`` has columns ``document``, ``section``, ``record`` (JSON text) and
    those of ``order``. ``documents`` gives each document's path and its pieces:
    literal text and the section whose records follow it ('' for none). A
    document that exists is replaced.
    """
    spark = records.sparkSession
    folder = work_folder(spark, "json-parts")
    (records.orderBy("document", "section", *order).select("document", "section", "record")
     .write.partitionBy("document", "section").option("compression", "none").text(folder))
    parts = _part_files(spark, folder)
    rows = [(full_path(spark, path), json.dumps([(text, parts.get((name, section), [])) for text, section in pieces]))
            for name, (path, pieces) in documents.items()]
    if rows:
        ship_package(spark)
        tasks = spark.createDataFrame(pd.DataFrame(rows, columns=["target", "pieces"])).repartition(len(rows), "target")
        tasks.mapInPandas(_join, "target string").collect()


class _Text:
    """A position in a stream of JSON text, of which only the part being read is held."""

    def __init__(self, stream):
        self.stream, self.text, self.at = stream, "", 0
        self.decode = json.JSONDecoder().raw_decode

    def more(self) -> bool:
        """Read on, as much again as is held, so that a long value is not parsed too often."""
        self.text = self.text[self.at:]
        self.at = 0
        new = self.stream.read(max(CHUNK, len(self.text)))
        self.text += new
        return bool(new)

    def next(self) -> str:
        """The next character that is not blank; it stays unread."""
        while True:
            self.at = _BLANK.match(self.text, self.at).end()
            if self.at < len(self.text):
                return self.text[self.at]
            if not self.more():
                raise ValueError("the JSON document ends too early")

    def value(self) -> str:
        """The text of the next value."""
        self.next()
        while True:
            try:
                _, end = self.decode(self.text, self.at)
            except json.JSONDecodeError:
                if not self.more():
                    raise
                continue
            if end < len(self.text) or not self.more():  # a number may go on in the next chunk
                found, self.at = self.text[self.at:end], end
                return found

    def items(self, close: str) -> Iterator[None]:
        """Stop at each item of the array or object that begins here."""
        self.at += 1
        while self.next() != close:
            if self.text[self.at] == ",":
                self.at += 1
                self.next()
            yield
        self.at += 1


def read_items(stream, arrays: Sequence[str]) -> Iterator[tuple[str, int, str]]:
    """(name, position, JSON text) of each record of the named arrays, and of each other value of the document.

    A document that is an array itself gives its records under the empty name.
    """
    text = _Text(io.TextIOWrapper(stream, encoding="utf-8-sig"))
    if text.next() == "[":
        for pos, _ in enumerate(text.items("]")):
            yield "", pos, text.value()
        return
    for _ in text.items("}"):
        name = json.loads(text.value())
        if text.next() != ":":
            raise ValueError(f"no value after {name!r}")
        text.at += 1
        if name in arrays and text.next() == "[":
            for pos, _ in enumerate(text.items("]")):
                yield name, pos, text.value()
        else:
            yield name, 0, text.value()
