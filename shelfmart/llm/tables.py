"""Corpus table readers and tokenizer path resolution."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfmart.errors import SettingError


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return a file's path in ``directory`` (default ``TOKENIZER_DIR``), for driver-only use."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)
