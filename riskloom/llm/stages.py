"""Resumable pipeline runner in which each stage reads the persisted output of the previous stage."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from riskloom import storage
from riskloom.llm.tables import read_corpus_table

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    sources: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Run the named stages in order on the ``documents`` table in ``data_dir`` and return the final output.

    Each stage attempt writes a new directory under ``output_dir/<name>``; nothing is overwritten. Completed output
    is reused as long as the files of the ``sources`` tables and the stage names up to that point are unchanged.
    Changes to a stage's code or settings are not detected and require a new stage name or output directory.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    lineage = _fingerprint_sources(spark, data_dir, sources)
    for name, stage in stages:
        lineage += f"/{name}"
        stage_dir, version = (
            f"{output_dir}/{name}",
            hashlib.sha256(lineage.encode()).hexdigest()[:16],
        )
        attempts = (
            f"{stage_dir}/{entry}"
            for entry in storage.list_folder(spark, stage_dir)
            if entry.startswith(version)
        )
        if path := next(
            (attempt for attempt in attempts if storage.is_complete(spark, attempt)),
            None,
        ):
            docs = spark.read.parquet(path)
        else:
            path = f"{stage_dir}/{version}-{uuid.uuid4().hex}"
            docs = storage.write_table(stage(spark, docs, data_dir), path)
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s: %d rows in %s", name, docs.count(), path)
    return docs


def _fingerprint_sources(
    spark: SparkSession, data_dir: str, sources: Sequence[str]
) -> str:
    """Hash the path, size and modification time of every source file, without reading its contents."""
    files = spark.read.load(
        [f"{data_dir}/{name}.parquet" for name in sources],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )
