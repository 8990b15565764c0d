"""Incremental secret scanning.

Each version of a text is a *blob*, content-addressed by its SHA-256. A ledger records the rule
versions each blob was scanned with and the resulting findings. A scan processes only the (blob,
rule version) pairs missing from the ledger, and joins findings back to every path containing the
blob. A new snapshot therefore scans only new texts, and changing a rule reruns only that rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from shelfmart.llm.rows import deduplicate_by_key, text_or_empty
from shelfmart.llm.secret_rules import RULES, SecretRule
from shelfmart.operators.joins import join_groups
from shelfmart.schemas import LONG, TEXT, build_schema
from shelfmart.sources.parquet import read_or_empty
from shelfmart.workspace import (
    broadcast_limit,
    new_scratch_path,
    materialize_as_parquet,
)

REDACTED = "[REDACTED]"

# Each entry is self-contained, so an interrupted scan leaves the ledger consistent.
LEDGER_SCHEMA = build_schema(
    blob=BinaryType(),
    rules=ArrayType(TEXT),
    spans=ArrayType(build_schema(rule=TEXT, start=LONG, end=LONG)),
)

_CONTENT_HASH_ROW_BYTES = 48


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


def _find_matches(rule: SecretRule) -> Column:
    """Return a pending rule's matches in order, with each one's length and preceding gap."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def to_match(segment: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["match"]).alias("length"),
            (F.length(segment["value"]) >= rule.min_length).alias("counts"),
        )

    is_pending = F.array_contains("rules", rule.version)
    has_match = is_pending & text.contains(rule.marker) & text.rlike(rule.pattern)
    return F.when(has_match, F.transform(segments, to_match)).otherwise(F.array())


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with its pending rules, reusing the input partitioning."""
    running_window = Window.partitionBy("blob", "match.rule").orderBy("place")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(running_window)
    span = F.struct(
        "match.rule", (F.col("end") - F.col("match.length")).alias("start"), "end"
    )
    matches = F.posexplode_outer(F.concat(*map(_find_matches, rules))).alias(
        "place", "match"
    )
    return (
        blobs.select("blob", "rules", matches)
        .withColumn("end", end)
        .groupBy("blob", "rules")
        .agg(F.collect_list(F.when(F.col("match.counts"), span)).alias("spans"))
    )


def redact_text(text: Column, findings: Column, mask: str = REDACTED) -> Column:
    """Replace findings with ``mask``, merging adjacent or overlapping spans."""
    starts = F.sort_array(findings["start"])
    ends = F.sort_array(findings["end"])
    # With starts and ends sorted independently, (end, next start) pairs give the uncovered gaps.
    next_starts = F.array_append(F.slice(starts, 2, F.size(starts)), F.length(text) + 1)
    gaps = F.filter(
        F.arrays_zip(ends.alias("start"), next_starts.alias("end")),
        lambda s: s.start < s.end,
    )

    # UTF-32 is fixed-width, so each gap can be sliced without scanning from the start of the text.
    def join_gaps_with_masks(utf32_text: Column) -> Column:
        def prepend_mask(gap: Column) -> Column:
            gap_bytes = F.substring(
                utf32_text, 4 * gap.start + 1, 4 * (gap.end - gap.start)
            )
            return F.decode(
                F.concat(F.lit(mask.encode("utf-32-be")), gap_bytes), "UTF-32"
            )

        return F.array_join(F.transform(gaps, prepend_mask), "")

    suffix = F.transform(F.array(F.encode(text, "UTF-32")), join_gaps_with_masks)[0]
    return F.when(
        F.size(findings) > 0, F.concat(F.left(text, starts[0]), suffix)
    ).otherwise(text)


@dataclass(frozen=True)
class SecretLedger:
    """An append-only Parquet directory of scan results.

    Its methods take *versions*: rows with a ``text`` column and any columns identifying its origin,
    such as a path and a revision. Null text is treated as empty, and texts are scanned in full.
    Every row gets a result, regardless of the other columns' names, nulls or duplicate values.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = RULES

    @classmethod
    def scratch(cls, spark: SparkSession) -> SecretLedger:
        """Create an empty ledger in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "secret_ledger"))

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.folder, LEDGER_SCHEMA)

    def unseen(self, versions: DataFrame) -> DataFrame:
        """Return each ``blob`` that still needs a scan, with pending rule versions in ``rules``."""
        scanned = (
            self.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending_rules = F.array_except(self._versions(), F.coalesce("seen", F.array()))
        blobs = (
            versions.select(_content_hash()).distinct().join(scanned, "blob", "left")
        )
        return blobs.select("blob", pending_rules.alias("rules")).where(
            F.size("rules") > 0
        )

    def update(self, versions: DataFrame) -> int:
        """Scan each :meth:`unseen` blob once, append the results and return the blob count."""
        pending = materialize_as_parquet(self.unseen(versions), "unseen_blobs")
        count = pending.count()
        if count:
            texts = versions.select(_content_hash(), text_or_empty())
            if count * _CONTENT_HASH_ROW_BYTES <= broadcast_limit(self.spark):
                texts = texts.join(
                    F.broadcast(pending.select("blob")), "blob", "left_semi"
                )
            blobs = deduplicate_by_key(texts, "blob").join(pending, "blob")
            _scan_blobs(blobs, self.rules).write.parquet(self.folder, mode="append")
        return count

    def scan(self, versions: DataFrame) -> DataFrame:
        """Update the ledger, and return each row as a ``version`` struct with its ``findings``.

        A finding has a ``kind``, and a ``start`` and exclusive ``end`` in code points. Findings are
        sorted by start, then by rule order. Findings from retired rules stay in the ledger but are
        not returned.
        """
        self.update(versions)
        keyed = versions.select(_content_hash(), F.struct("*").alias("version"))
        return join_groups(keyed, self._findings(), ["blob"], "left").select(
            "version", F.coalesce("findings", F.array()).alias("findings")
        )

    def redact(self, versions: DataFrame, mask: str = REDACTED) -> DataFrame:
        """Mask secrets in ``text``, preserving all rows and columns. Null text stays null.

        An int or long ``n_chars`` column is recomputed for redacted rows; if it has any other
        type, it is left unchanged.
        """
        findings = F.col("findings")
        text = redact_text(F.col("version.text").cast("string"), findings, mask)
        masked = self.scan(versions).withColumn("text", text)
        version = F.col("version").withField("text", F.col("text"))
        if dict(versions.dtypes).get("n_chars") in ("int", "bigint"):
            length = F.when(F.size(findings) > 0, F.length("text"))
            version = version.withField(
                "n_chars", F.coalesce(length, "version.n_chars")
            )
        return masked.select(version.alias("version")).select("version.*")

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])

    def _findings(self) -> DataFrame:
        """Return the current rules' findings per blob, materialized to give joins size stats."""
        kinds = F.lit([rule.kind for rule in self.rules])
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "place", "end")))

        def to_finding(span: Column) -> Column:
            kind = F.element_at(kinds, span.place.cast("int"))
            return F.struct(
                kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
            )

        return materialize_as_parquet(
            self.read()
            .select("blob", F.inline("spans"))
            .withColumn("place", F.array_position(self._versions(), F.col("rule")))
            .where(F.col("place") > 0)
            .groupBy("blob")
            .agg(F.transform(sorted_spans, to_finding).alias("findings")),
            "findings",
        )
