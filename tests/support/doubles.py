"""Test doubles for models, stores and failing sinks."""

import json
import sqlite3
from contextlib import closing, contextmanager
from datetime import datetime
from types import SimpleNamespace
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tastesync.sources.calls import RejectedError
from tastesync.sources.row_store import sql_client
from tastesync.sources.schemas import USER_ITEM_KEY, SERVING
from tastesync.sources.tables import BatchRejectedError
from tests.support.tables import embedding


class SinkDown(Exception):
    pass


class FailingTable:
    """Table wrapper that raises ``SinkDown`` either before or after applying each write."""

    def __init__(self, table, after_writing: bool):
        self.read = table.read
        self.append = self._failing(table.append, after_writing)
        self.upsert = self._failing(table.upsert, after_writing)
        self.replace = self._failing(table.replace, after_writing)

    @staticmethod
    def _failing(write, after_writing: bool):
        def failing_write(df, label=None):
            if after_writing:
                write(df, label)
            raise SinkDown

        return failing_write


class SqliteServingTable:
    """SQLite serving table with a CHECK constraint, usable as a table or through a client."""

    def __init__(self, path, constraint: str, rows=()):
        self._path = str(path)
        with closing(self._open()) as connection, connection:
            connection.execute(
                f"CREATE TABLE t (user_id, item_id, point_id, CHECK ({constraint}))"
            )
            connection.execute("CREATE INDEX pairs ON t (user_id, item_id)")
            connection.execute("PRAGMA ignore_check_constraints = ON")
            connection.executemany(
                "INSERT INTO t VALUES (:user_id, :item_id, :point_id)", rows
            )

    def connect(self):
        return sql_client(self._open, "t", USER_ITEM_KEY, marker="?")

    def read(self, spark=None):
        with closing(self._open()) as connection:
            rows = [
                dict(zip(SERVING.names, row))
                for row in connection.execute("SELECT * FROM t")
            ]
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SERVING))
        return (spark or SparkSession.active()).createDataFrame(arrow_table)

    def upsert(self, df, label=None):
        try:
            with self.connect() as client:
                client.upsert([row.asDict() for row in df.collect()])
        except sqlite3.IntegrityError as error:
            raise BatchRejectedError(str(error)) from error

    def _open(self):
        connection = sqlite3.connect(self._path, timeout=60)
        connection.execute("PRAGMA synchronous = OFF")
        return connection


class CallLog:
    """File-backed log of client calls, shared across Spark tasks."""

    def __init__(self, folder):
        self._path = folder / "calls.log"
        self._path.touch()

    def note(self, *fields):
        with open(self._path, "ab", buffering=0) as file:
            file.write(f"{json.dumps(fields)}\n".encode())

    def read(self):
        return [tuple(json.loads(line)) for line in self._path.read_text().splitlines()]


class JsonStore:
    """Fake vector store whose client only sends and receives JSON."""

    def __init__(self, folder, vectors=()):
        self._folder = folder
        self._held = {
            (v["namespace"], v["id"]): json.dumps(v, default=datetime.isoformat)
            for v in vectors
        }

    def lookup(self, namespace, ids):
        return [
            json.loads(line) for id in ids if (line := self._held.get((namespace, id)))
        ]

    @contextmanager
    def connect(self):
        with open(self._folder / f"{uuid4().hex}.jsonl", "w") as file:

            def write(namespace, vectors):
                if any(
                    v["metadata"] is None or not any(v["embedding"]) for v in vectors
                ):
                    raise RejectedError("invalid vector")
                file.writelines(
                    f"{json.dumps({'namespace': namespace, **v})}\n" for v in vectors
                )

            yield write

    def uploaded(self):
        texts = (path.read_text() for path in self._folder.glob("*.jsonl"))
        return [json.loads(line) for text in texts for line in text.splitlines()]


class LengthModel:
    """Fake model that embeds an input as its length, or NaN for an image ending in a zero byte."""

    def encode_texts(self, texts):
        return np.array([embedding(len(text)) for text in texts])

    def encode_images(self, images):
        return np.array(
            [embedding(len(image) if image[-1] else np.nan) for image in images]
        )


def knows_every_point(namespace, ids):
    return [
        dict(id=id, embedding=embedding(7), metadata=dict(listing_id=f"L-{id}"))
        for id in ids
    ]


@contextmanager
def store_refusing_u1():
    def write(namespace, vectors):
        if namespace == "u1":
            raise RejectedError("quota exceeded")

    yield write


@contextmanager
def store_accepting_all():
    yield SimpleNamespace(upsert=lambda *_: None, delete=lambda *_: None)


@contextmanager
def unreadable(files):
    """Corrupt ``files`` for the duration of the block so that reading any of them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    for path in original_contents:
        path.write_bytes(b"unreadable")
    yield len(original_contents)
    for path, content in original_contents.items():
        path.write_bytes(content)
