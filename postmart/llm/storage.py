"""Intermediate tables and binary files in the cluster's shared folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame

from postmart.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Cuts the lineage (a lost executor costs at most the tasks of the next
    step), computes ``df`` once however often it is read, and gives the
    planner the table's true size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str):
    """(pyarrow file system, path) of a folder URI such as ``hdfs://…``, ``s3://…`` or ``file:/…``."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, name: str):
    """(file system, path) for a file to write below ``folder``, which is created if missing."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    return system, posixpath.join(path, name)
