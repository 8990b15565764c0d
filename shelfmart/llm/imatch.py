"""I-Match fingerprints: hashes of a document's sorted mid-frequency terms.

Very common terms are uninformative and very rare ones are mostly noise, so only a *lexicon* of
terms within an inverse document frequency (IDF) band is used (Chowdhury et al., 2002). A single
changed term still changes that hash, so the terms are also hashed under randomised subsets of the
lexicon, some of which exclude the changed term (Kolcz et al., 2004).

The subsets form ``chains``, in which each level samples a quarter of the previous one. The more two
documents differ, the deeper the level at which their hashes first match, which gives a similarity
score. Chains continue until a document has no terms left, so its length does not limit the score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.text import words
from shelfmart.llm.rows import text_or_empty
from shelfmart.workspace import materialize_with_stats

# Natural-log IDF: keeps terms that appear in at most 37% of documents and at least 1 in 8,100.
IDF_BAND = (1.0, 9.0)
MAX_BROADCAST_BYTES = 32 << 20

_LEXICON_DROP_ONE_IN = 4
_HASH_RANGE = 2.0**63
_SIGNATURE_DIGITS = 16


def build_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each ``term`` within the IDF band that appears in at least two rows.

    Terms are lowercase alphanumeric sequences. The upper IDF limit bounds the lexicon size by the
    mean terms per document times ``exp(limit)``, regardless of corpus size. The size is still
    measured, and the lexicon gets a broadcast hint only if it fits; otherwise a sort-merge join is
    used.
    """
    idf = F.log(docs.count() / F.col("count"))
    frequencies = (
        docs.select(F.explode(words(text_or_empty())).alias("term"))
        .groupBy("term")
        .count()
    )
    in_band = frequencies.where((F.col("count") > 1) & idf.between(*idf_band))
    lexicon, stats = materialize_with_stats(in_band.select("term"))
    return lexicon.hint("broadcast" if stats.bytes <= max_broadcast_bytes else "merge")


def _signature(terms: Column) -> Column:
    digest = F.substring(F.sha1(F.array_join(terms, " ")), 1, _SIGNATURE_DIGITS)
    return F.when(F.size(terms) > 0, digest).otherwise("")


@dataclass(frozen=True)
class IMatch:
    """Builds I-Match fingerprints, which are comparable only for identical settings and lexicons."""

    chains: int = 6
    min_terms: int = 5
    seed: int = 0

    def fingerprints(
        self, docs: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keys``, lexicon term count ``n_terms`` and ``fingerprint`` of each full text.

        A fingerprint is a colon-separated list of signatures: one for the full lexicon, then one per
        subset, which is empty if the text has no terms in that subset. It ends at the last non-empty
        level, so its length is logarithmic in ``n_terms``. Texts with fewer than ``min_terms`` terms
        have too little to match on, so their first signature is a hash of the text itself.

        Null text is treated as empty, null keys are treated like any other key, rows with the same
        keys and text are deduplicated, and other columns are ignored. Input already partitioned by
        a subset of the keys is not shuffled again.
        """
        # Hash in a separate select from the explode to avoid rehashing the text for every word.
        tokenized = docs.select(
            *keys,
            F.xxhash64(text_or_empty()).alias("_text_hash"),
            words(text_or_empty()).alias("_words"),
        )
        terms = tokenized.select(
            *keys, "_text_hash", F.posexplode_outer("_words").alias("_place", "_word")
        )
        lexicon_terms = lexicon.select(F.col("term").alias("_term"))
        # Always keep each text's first row so that texts without lexicon terms are not dropped.
        should_keep = F.col("_term").isNotNull() | (F.coalesce("_place", F.lit(0)) == 0)
        doc_terms = (
            terms.join(lexicon_terms, F.col("_word") == F.col("_term"), "left")
            .where(should_keep)
            .groupBy(*keys, "_text_hash")
            .agg(F.sort_array(F.collect_set("_term")).alias("_terms"))
        )

        text_signature = F.format_string("%016x", "_text_hash")
        has_min_terms = F.size("_terms") >= self.min_terms
        initial_threshold = F.lit(_HASH_RANGE / _LEXICON_DROP_ONE_IN)
        doc_terms = doc_terms.select(
            *keys,
            F.size("_terms").alias("n_terms"),
            F.when(has_min_terms, _signature(F.col("_terms")))
            .otherwise(text_signature)
            .alias("fingerprint"),
            self._thinned(
                F.array_repeat("_terms", self.chains), initial_threshold
            ).alias("_subsets"),
        )
        full_fingerprint = self._with_chains(
            F.col("fingerprint"), F.col("_subsets"), initial_threshold
        )
        return doc_terms.withColumn("fingerprint", full_fingerprint).drop("_subsets")

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' lexicon terms from their fingerprints.

        Along a chain, the differing terms are exhausted first and the shared terms later. In between,
        the signatures match for about ``log(all terms / differing terms)`` levels. The standard error
        is at most about ``0.55 / sqrt(chains)``, regardless of text length.
        """
        left_signatures = F.split(left, ":")
        right_signatures = F.split(right, ":")
        matches = F.zip_with(
            left_signatures, right_signatures, lambda a, b: a.eqNullSafe(b) & (a != "")
        )
        levels = F.size(F.array_remove(matches, False)) / self.chains
        return F.when(left_signatures[0] == right_signatures[0], 1.0).otherwise(
            1 - F.pow(float(_LEXICON_DROP_ONE_IN), -levels)
        )

    def _draw(self, term: Column, chain: Column) -> Column:
        """Hash a term into ``[0, _HASH_RANGE)``. Terms with smaller hashes stay in the chain longer."""
        return F.shiftrightunsigned(
            F.xxhash64(self.seed * self.chains + chain, term), 1
        )

    def _thinned(self, subsets: Column, threshold: Column) -> Column:
        def sample_terms(terms: Column, chain: Column) -> Column:
            return F.filter(terms, lambda term: self._draw(term, chain) < threshold)

        return F.transform(subsets, sample_terms)

    def _with_chains(
        self, fingerprint: Column, subsets: Column, threshold: Column
    ) -> Column:
        """Append the signatures of the subsets and each further subsample until no terms remain."""

        def min_hash(terms: Column, chain: Column) -> Column:
            return F.array_min(F.transform(terms, lambda term: self._draw(term, chain)))

        def build_state(
            signatures: Column, remaining: Column, level_threshold: Column
        ) -> Column:
            return F.struct(
                signatures.alias("signed"),
                remaining.alias("left"),
                level_threshold.alias("below"),
            )

        def append_level(acc: Column, _: Column) -> Column:
            signatures = F.concat_ws(
                ":", acc["signed"], F.transform(acc["left"], _signature)
            )
            next_threshold = acc["below"] / _LEXICON_DROP_ONE_IN
            return build_state(
                signatures, self._thinned(acc["left"], next_threshold), next_threshold
            )

        smallest_hash = F.array_min(F.transform(subsets, min_hash))
        depth = F.floor(
            F.log(float(_LEXICON_DROP_ONE_IN), _HASH_RANGE / (smallest_hash + 1.0))
        )
        levels = F.sequence(F.lit(1), F.greatest(depth, F.lit(1)))
        return F.aggregate(
            levels, build_state(fingerprint, subsets, threshold), append_level
        )["signed"]
