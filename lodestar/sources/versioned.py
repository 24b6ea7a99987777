"""Tables replaced as a whole: each merge writes a new numbered version folder.

Parquet files cannot be updated in place, and a job must never overwrite the
files it is reading.  A merge therefore reads the latest committed version,
writes ``v<N+1>`` beside it and commits it with a marker file.  Readers take
the highest committed version, so a crash mid-write leaves the old version in
force, and re-writing the same version number is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar import fs

COMMIT_MARKER = "_COMMITTED"


def version_dir(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:010d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, root):
        if name.startswith("v") and name[1:].isdigit():
            v = int(name[1:])
            if fs.exists(spark, f"{version_dir(root, v)}/{COMMIT_MARKER}"):
                out.append(v)
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str, part: str) -> DataFrame | None:
    """The named part table of the latest committed version, or None if there is none."""
    v = latest_version(spark, root)
    if v is None:
        return None
    return spark.read.parquet(f"{version_dir(root, v)}/{part}")


def commit_version(spark: SparkSession, root: str, parts: dict[str, DataFrame],
                   version: int | None = None, note: str = "") -> int:
    """Write ``parts`` as version ``version`` (default: latest + 1) and mark it committed."""
    if version is None:
        latest = latest_version(spark, root)
        version = 1 if latest is None else latest + 1
    target = version_dir(root, version)
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{target}/{name}")
    fs.write_text_file(spark, f"{target}/{COMMIT_MARKER}", note)
    return version


def read_before(spark: SparkSession, root: str, part: str, version: int) -> DataFrame | None:
    """The named part of the latest committed version below ``version``, or None."""
    older = [v for v in committed_versions(spark, root) if v < version]
    if not older:
        return None
    return spark.read.parquet(f"{version_dir(root, older[-1])}/{part}")
