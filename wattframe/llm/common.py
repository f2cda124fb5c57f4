"""Helpers that the corpus operators share."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.session import scratch_path
from wattframe.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rows of a few numbers each: some 64 MB once they are broadcast.
BROADCAST_ROWS = 1_000_000


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table ``name`` (documents, pages, benchmark) under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stored_with_path(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder under the shared checkpoint folder; what was written, and the folder.

    This cuts the lineage, and what follows survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to and read from a fresh folder under the shared checkpoint folder."""
    return stored_with_path(df, name)[0]


def broadcast_up_to(side: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``side``, with a broadcast hint if it has at most ``max_rows`` rows.  Count only stored tables this way."""
    return F.broadcast(side) if side.limit(max_rows + 1).count() <= max_rows else side


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and everything else as it is."""
    return F.translate(text, UPPER, LOWER)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``key``, written as decimal text, leaves ``fold`` when divided by ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def give_back_memory() -> None:
    """Return what a task has freed to the machine.  Its Python worker outlives it, and would keep that while it waits."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
