"""I-Match fingerprints, implemented with built-in DataFrame functions only.

Very common words are uninformative and very rare ones are often noise, so the lexicon contains only
words within a range of inverse document frequency (IDF). A document's signature is the hash of its
sorted distinct lexicon words. A single changed word changes that hash, so additional signatures are
computed over random subsets of the lexicon. The subsets range from large to tiny, so the fraction
of matching signatures distinguishes small edits from large ones in texts of any length.

The words in a large cluster of near-duplicates are all too common for the IDF range. A text with
too few lexicon words is therefore padded with its other words, in an order that is the same for all
texts. It is padded only up to the minimum, so there is no threshold at which a small edit changes
every signature.
"""

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.rows import text_or_empty
from candleflow.operators.skew import join_lookup
from candleflow.runtime import scratch_table

_SEPARATOR = "-"
# Minimum fraction and, if available, minimum number of a text's distinct words to fingerprint.
_MIN_TERM_RATIO = 0.25
_MIN_WORDS = 8


@dataclass(frozen=True)
class LexiconSubsetConfig:
    """Random subsets whose fraction of the lexicon decreases from ``largest`` to ``smallest``."""

    count: int = 32
    largest: float = 1 / 2
    smallest: float = 1 / 512
    seed: int = 0

    def ranges(self) -> list[tuple[int, int]]:
        """Return each subset as a randomly positioned range of 32-bit term hashes."""
        rng = random.Random(self.seed)
        decay = (self.smallest / self.largest) ** (1 / max(self.count - 1, 1))
        widths = [int(self.largest * decay**i * (2**32 - 1)) for i in range(self.count)]
        starts = [rng.randrange(-(2**31), 2**31 - width) for width in widths]
        return [(start, start + width) for start, width in zip(starts, widths)]


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(2_000)
) -> DataFrame:
    """Return the ``term`` hash of every word with an IDF between ``min_idf`` and ``max_idf``.

    IDF is ``ln(rows / distinct texts containing the word)``, so duplicates do not increase a word's
    document frequency. Words that occur in only one text are excluded. Null texts, empty texts and
    repeated rows all count as rows. Regardless of corpus size, the lexicon is no larger than the
    mean number of distinct words per document times ``exp(max_idf)``.
    """
    idf = F.log(docs.count() / F.col("count"))
    return scratch_table(
        docs.select(F.xxhash64("text").alias("version"), _term_hashes().alias("terms"))
        .dropDuplicates(["version"])
        .select(F.explode_outer("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("term").alias("count"))
        .filter(F.when(F.col("count") > 1, idf).between(min_idf, max_idf))
        .select("term"),
        "lexicon",
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    subsets: LexiconSubsetConfig = LexiconSubsetConfig(),
) -> DataFrame:
    """Return ``doc_id`` and a ``fingerprint`` for every row, based only on the row's text.

    A fingerprint is a delimited list of hex signatures: one for the full lexicon, then one per
    subset, left blank if the text has no words in that subset. Padding words count as lexicon words
    in every signature. Null and empty texts have the same fingerprint.
    """
    terms = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), _term_hashes().alias("terms")
    )
    occurrences = terms.select(
        "doc_id", "version", F.posexplode_outer("terms").alias("place", "term")
    )
    lexicon_lookup = lexicon.select("term", F.lit(True).alias("is_listed"))
    selected_terms = (
        join_lookup(occurrences, lexicon_lookup, ["term"], "left", spread_by=["doc_id"])
        .groupBy("doc_id", "version")
        .agg(
            F.collect_set(F.when(F.col("is_listed"), F.col("term"))).alias("listed"),
            F.collect_set(F.when(F.isnull("is_listed"), F.col("term"))).alias("others"),
            F.count_if(F.zeroifnull("place") == 0).cast("int").alias("rows"),
        )
        .select(
            "doc_id",
            "rows",
            _pad_terms(F.col("listed"), F.col("others")).alias("terms"),
        )
    )

    def terms_in_range(low: int, high: int) -> Column:
        return F.filter("terms", lambda term: term.between(low, high))

    signatures = F.transform(
        F.array(*(terms_in_range(*bounds) for bounds in subsets.ranges())), _signature
    )
    fingerprint = F.lower(
        F.concat_ws(_SEPARATOR, F.hex(F.xxhash64("terms")), signatures)
    )
    return selected_terms.select(
        "doc_id", F.explode(F.array_repeat(fingerprint, "rows")).alias("fingerprint")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring those blank on both sides."""
    matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda a, b: F.when((a != "") | (b != ""), a == b),
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        F.array_compact(matches)
    )


def _term_hashes() -> Column:
    """Return the hashes of the text's distinct lowercased words."""
    words = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_distinct(F.transform(words, lambda word: F.hash(word)))


def _pad_terms(lexicon_terms: Column, others: Column) -> Column:
    """Pad ``lexicon_terms`` with ``others`` up to the minimum term count, and sort the result."""
    min_terms = F.greatest(
        F.ceil(_MIN_TERM_RATIO * (F.size(lexicon_terms) + F.size(others))),
        F.lit(_MIN_WORDS),
    )
    n_missing = (min_terms - F.size(lexicon_terms)).cast("int")
    # Subsets are ranges of term hashes, so order by a second hash to avoid favouring any subset.
    candidates = F.sort_array(
        F.transform(others, lambda t: F.struct(F.hash(t), t.alias("term")))
    )
    padded = F.concat(lexicon_terms, F.slice(candidates["term"], 1, n_missing))
    return F.sort_array(F.when(n_missing > 0, padded).otherwise(lexicon_terms))


def _signature(terms: Column) -> Column:
    unsigned_hash = F.hash(terms).cast("bigint") + 2**31
    return F.when(F.size(terms) > 0, F.hex(unsigned_hash)).otherwise("")
