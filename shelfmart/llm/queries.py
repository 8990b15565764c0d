"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

For operators with large outputs, the query returns sizes and digests instead. These can be used to
compare two runs or two copies of a corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.compression_bands import evaluate_quality
from shelfmart.llm.merge_replay import encode_documents
from shelfmart.llm.mixing import MixConfig, cycling_weights, plan_mix
from shelfmart.llm.rows import document_id
from shelfmart.llm.secret_ledger import SecretLedger
from shelfmart.llm.secret_rules import BASE_RULES
from shelfmart.llm.simhash import group_near_duplicates
from shelfmart.llm.style_tree import extract_main_text
from shelfmart.llm.tables import read_documents, read_pages, get_tokenizer_path
from shelfmart.llm.token_shards import read_token_shards, write_token_shards
from shelfmart.llm.vocabulary import Ranks, read_ranks
from shelfmart.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def standard_ranks() -> Ranks:
    return read_ranks(get_tokenizer_path(BYTE_TOKENIZER))


def standard_recipe() -> MixConfig:
    """Return a config that cycles source weights 1, 2 and 3 and preserves the corpus size."""
    return MixConfig(cycling_weights(1, 2, 3), share=1.0, max_copies=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return plan_mix(read_documents(spark, data_dir), standard_recipe())


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, and return each document's offset and checksum."""
    docs = read_documents(spark, data_dir)
    shard_dir = new_scratch_path(spark, "token_shards")
    write_token_shards(
        docs,
        shard_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    tokenized = read_token_shards(spark, shard_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_pages(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a digest for base rules."""
    docs = read_documents(spark, data_dir).select(document_id(), "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        labels = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(labels, ",")

    return (
        SecretLedger.scratch(spark)
        .scan(docs)
        .select(
            "version.doc_id",
            *(
                F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias(
                "base_sha256"
            ),
            format_findings(F.col("findings")).alias("spans"),
        )
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    docs = read_documents(spark, data_dir)
    return encode_documents(docs, standard_ranks(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filters."""
    return evaluate_quality(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    return group_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )
