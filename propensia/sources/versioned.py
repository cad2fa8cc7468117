"""Tables that change by whole versions and rewrite only the buckets that a change touches.

A folder holds one or more tables, cut alike into buckets by a hash of their key.  A change writes
new files for the buckets it touches and then a small marker file that lists, for every bucket, the
files that count from now on.  All tables of the folder thus switch in one step: a job that stops at
any point leaves the version before it, and readers never see half a change.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from propensia.session import file_system, remove_scratch

BUCKET_COL = "_bucket"
WRITE_COL = "_write"
VERSIONS = "_versions"
ROWS_PER_BUCKET = 1_000_000

#: Folders that this process wrote, which it may remove once no recent version needs them.
_written: set[str] = set()


@dataclass(frozen=True)
class Version:
    """One state of a folder: its number of buckets, and each table's schema and files by bucket."""

    number: int
    buckets: int
    schemas: dict[str, dict]
    files: dict[str, dict[str, str]]

    def folders(self, path: str) -> set[str]:
        return {f"{path}/{name}/{WRITE_COL}={write}" for name, held in self.files.items() for write in held.values()}


def versions(spark: SparkSession, path: str) -> list[int]:
    system, folder = file_system(spark, f"{path}/{VERSIONS}")
    names = [s.getPath().getName() for s in system.listStatus(folder)] if system.exists(folder) else []
    return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json") and name[0] != ".")


def read_version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """The latest version (or a given one); None before the first."""
    known = versions(spark, path)
    if not known:
        return None
    lines = spark.read.text(f"{path}/{VERSIONS}/{known[-1] if number is None else number}.json", wholetext=True)
    return Version(**json.loads(lines.first()["value"]))


def bucket_count(rows: int) -> int:
    """Buckets for a table of so many rows: a power of two, doubled whenever they are full."""
    return 1 << max(0, (-(-rows // ROWS_PER_BUCKET) - 1).bit_length())


def bucket_of(*cols: Column | str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def _rows(spark: SparkSession, path: str, name: str, schema: dict, held: dict[str, str]) -> DataFrame:
    kind = StructType.fromJson(schema)
    if not held:
        return spark.createDataFrame([], StructType([*kind, StructField(BUCKET_COL, IntegerType())]))
    full = StructType([*kind, StructField(WRITE_COL, StringType()), StructField(BUCKET_COL, IntegerType())])
    folders = [f"{path}/{name}/{WRITE_COL}={write}/{BUCKET_COL}={bucket}" for bucket, write in held.items()]
    return spark.read.schema(full).option("basePath", f"{path}/{name}").parquet(*folders).drop(WRITE_COL)


def read_table(spark: SparkSession, path: str, name: str = "rows", version: Version | None = None, buckets: list[int] | None = None) -> DataFrame:
    """Rows of a table with their bucket, of all buckets or some, in the latest version or a given one."""
    version = version or read_version(spark, path)
    if version is None:
        raise ValueError(f"No version of a table under {path!r}")
    held = version.files[name]
    chosen = held if buckets is None else {str(b): held[str(b)] for b in buckets if str(b) in held}
    return _rows(spark, path, name, version.schemas[name], chosen)


class Change:
    """New files for some tables of a folder, which count from ``publish`` on."""

    def __init__(self, spark: SparkSession, path: str, buckets: int) -> None:
        self.spark, self.path, self.buckets, self.write_id = spark, path, buckets, uuid.uuid4().hex
        self.schemas: dict[str, dict] = {}
        self.files: dict[str, dict[str, str]] = {}

    def write(self, name: str, rows: DataFrame, bucket: Column) -> DataFrame:
        """Write the whole new content of the touched buckets and return it as written.

        Small buckets share a task and a large one is split over several.
        """
        folder = f"{self.path}/{name}/{WRITE_COL}={self.write_id}"
        placed = rows.drop(BUCKET_COL).withColumn(BUCKET_COL, bucket)
        placed.hint("rebalance", BUCKET_COL).write.partitionBy(BUCKET_COL).parquet(folder)
        _written.add(folder)
        system, place = file_system(self.spark, folder)
        found = [s.getPath().getName() for s in system.listStatus(place)]
        self.files[name] = {f.split("=")[1]: self.write_id for f in found if f.startswith(f"{BUCKET_COL}=")}
        self.schemas[name] = StructType([f for f in placed.schema if f.name != BUCKET_COL]).jsonValue()
        return _rows(self.spark, self.path, name, self.schemas[name], self.files[name])

    def publish(self, previous: Version | None, touched: list[int] | None = None) -> Version:
        """Make the next version: what was written for the ``touched`` buckets (all by default), the rest as before.

        Fails if another job has published that version in the meantime.
        """
        kept = {} if previous is None or touched is None else {
            name: {b: write for b, write in held.items() if int(b) not in set(touched)} for name, held in previous.files.items()
        }
        files = {name: kept.get(name, {}) | held for name, held in self.files.items()}
        version = Version(previous.number + 1 if previous else 1, self.buckets, self.schemas, files)
        system, draft = file_system(self.spark, f"{self.path}/{VERSIONS}/.{self.write_id}")
        _, marker = file_system(self.spark, f"{self.path}/{VERSIONS}/{version.number}.json")
        stream = system.create(draft, True)
        stream.write(json.dumps(vars(version)).encode())
        stream.close()
        if system.exists(marker) or not system.rename(draft, marker):
            raise RuntimeError(f"Version {version.number} of {self.path!r} was published by another job")
        if previous and previous.number > 1:
            # Readers of the version just replaced can finish; older files of this process go.
            older = read_version(self.spark, self.path, previous.number - 1).folders(self.path)
            for folder in (older & _written) - previous.folders(self.path) - version.folders(self.path):
                remove_scratch(self.spark, folder)
                _written.discard(folder)
        return version
