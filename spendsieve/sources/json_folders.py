"""Read and write plain JSON Lines exports at a fixed path, compatible with any JSON reader.

Spark first writes to a hidden staging directory, so a failed job leaves the export unchanged. The staged files are
then renamed to ``part-00000.json``, ``part-00001.json`` and so on, each atomically replacing its previous version.
Spark's overwrite mode would delete everything at the target path. Here unrelated files are preserved, and stale part
files left over from a larger export are truncated.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendsieve.sources.files import HadoopFileSystem, escape_glob

_PART_FILE_PATTERN = r"part-[0-9]{5,}\.json"


def _publish(df: DataFrame, directory: str, file_format: str) -> None:
    fs = HadoopFileSystem(df.sparkSession)
    staging_dir = f"{directory}/_draft-{uuid.uuid4().hex}"
    fs.claim_folder(staging_dir)
    try:
        df.write.save(f"{staging_dir}/rows", file_format, ignoreNullFields=False)
        parts = {
            f"part-{index:05d}.json": path
            for index, path in enumerate(fs.children(f"{staging_dir}/rows"))
        }
        existing_names = {path.rpartition("/")[2] for path in fs.children(directory)}
        for name, path in parts.items():
            fs.replace(f"{directory}/{name}", path)
        for name in existing_names - parts.keys():
            if re.fullmatch(_PART_FILE_PATTERN, name):
                fs.write(f"{directory}/{name}", "")
    finally:
        fs.release_folder(staging_dir)


def read_json(
    spark: SparkSession, directory: str, schema: StructType | str
) -> DataFrame:
    """Read an export, failing on records that do not match the schema instead of returning nulls."""
    return spark.read.json(
        escape_glob(directory), schema, mode="FAILFAST", pathGlobFilter="part-*.json"
    )


def write_json(df: DataFrame, directory: str) -> DataFrame:
    """Overwrite the export in ``directory``, preserving row order and null fields, and read it back."""
    _publish(df, directory, "json")
    return read_json(df.sparkSession, directory, df.schema)


def write_json_lines(lines: DataFrame, directory: str) -> None:
    """Overwrite an export like ``write_json``, from a single column of already serialized JSON."""
    _publish(lines, directory, "text")
