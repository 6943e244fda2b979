"""Tables that are replaced without ever being absent, and stage output reused on restart.

A stored table is a folder of numbered versions. A writer fills a folder of its own and
renames it to the next number; a reader takes the highest number. So a stop at any
moment leaves the last complete version in place, and nothing has to be repaired. Earlier
versions stay, so that what was read from them can still be computed.
"""

from __future__ import annotations

import ast
import hashlib
import json
import re
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from factorlab.session import checkpoint_root
from factorlab.sources.tables import table_path

VERSION = re.compile(r"v(\d{8})$")


class MovedOn(OSError):
    """Another writer published a version since the one that this writer followed."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of a stored table, or None."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return max((f"{path.rstrip('/')}/{n}" for n in names if VERSION.match(n)), default=None)


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that hold what matches a pattern."""
    fs, p = _fs(spark, pattern)
    return sorted(s.getPath().getParent().getName() for s in fs.globStatus(p) or [])


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a stored Parquet table."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of a table in {path}")
    return spark.read.parquet(version)


def write_atomically(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None,
                     fmt: str = "parquet", header: bool = False, follows: str | None = "any") -> str:
    """Store ``df`` as the next version of the table at ``path``; returns the version's folder.

    Of two writers that finish with the same number one fails and leaves the other's
    version whole. Earlier versions stay. ``follows`` is the version that ``df`` was made from,
    None if there was none: ``MovedOn`` is raised if another one is the newest by now.
    """
    base = path.rstrip("/")
    unfinished = f"{base}/.writing-{uuid.uuid4().hex}"
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", str(header).lower()).csv(unfinished)
    else:
        w.format(fmt).save(unfinished)
    before = current_version(spark, path)
    if follows not in ("any", before):
        raise MovedOn(f"{before} was published after {follows}; the data stay in {unfinished}")
    number = int(VERSION.search(before)[1]) + 1 if before else 0
    version = f"{base}/v{number:08d}"
    fs, source = _fs(spark, unfinished)
    _, target = _fs(spark, version)
    if fs.exists(target) or not fs.rename(source, target):
        raise MovedOn(f"could not put {version} in place; the data stay in {unfinished}")
    return version


def code_version(module: str) -> str:
    """A hash of the source of a module and of all modules of this package that it imports, itself or through others."""
    root = Path(__file__).resolve().parents[1]
    waiting, seen = [module], {}
    while waiting:
        package, *names = waiting.pop().split(".")
        place = root.joinpath(*names)
        file = next((f for f in (place.with_suffix(".py"), place / "__init__.py") if f.is_file()), None)
        if package == root.name and file and file not in seen:
            seen[file] = file.read_bytes()
            for node in ast.walk(ast.parse(seen[file])):
                if isinstance(node, ast.ImportFrom):  # what is imported may itself be a module
                    waiting += [str(node.module), *(f"{node.module}.{a.name}" for a in node.names)]
    return hashlib.sha1(b"".join(seen[f] for f in sorted(seen))).hexdigest()


def input_version(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and modification time of a file, or of every file below a folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)


def stage_key(spark: SparkSession, params: dict, module: str, tables: Sequence[str]) -> str:
    """A key that changes with the parameters, the code that ``module`` uses, and the ``tables`` read from ``data_dir``."""
    inputs = [input_version(spark, table_path(params["data_dir"], t)) for t in sorted(tables)]
    known = {**params, "code": code_version(module), "input": inputs}
    return hashlib.sha1(json.dumps(known, sort_keys=True, default=str).encode()).hexdigest()[:16]


def stage_path(spark: SparkSession, name: str, params: dict, module: str, tables: Sequence[str]) -> str | None:
    """Where a stage of these parameters, code and input is saved; None without a configured ``spark.checkpoint.dir``."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        return None
    return f"{checkpoint_root(spark)}/stages/{name}-{stage_key(spark, params, module, tables)}"


def reuse_or_compute(spark: SparkSession, name: str, params: dict, tables: Sequence[str], compute: Callable[[], DataFrame],
                     partition_by: list[str] | None = None) -> DataFrame:
    """Read the stage saved for these parameters, input and code, or compute, save and read it.

    The input is the files of ``tables``, the code is the module of ``compute`` and what it
    imports. Without a configured ``spark.checkpoint.dir`` the stage is computed and not
    saved (the library never falls back to a machine-local folder).
    """
    path = stage_path(spark, name, params, compute.__module__, tables)
    if path is None:
        return compute()
    if current_version(spark, path) is None:
        write_atomically(spark, compute(), path, partition_by)
    return read_stored(spark, path)
