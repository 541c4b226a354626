"""Main text extraction from web pages using suffix arrays.

The pages' token streams (both tags and words) are concatenated, and a suffix array finds the long
substrings that distinct pages of a host share in the same layout slot. Each suffix array covers one
shard of pages. Its counts are summed across shards before use, so every page is compared against
its entire host. Parsed pages stay in their shard files and are never shuffled.

Not all repeated text is boilerplate: articles quote each other, and one article may appear under
many URLs. A repeated block is therefore removed only if it occurs on most of the host's pages, or
if its slot contains repeated text on nearly all pages. In both counts, duplicates of a page share
a single vote.

Unique text is kept unless the markup shows that it is outside the article.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.article import BlockPosition, select_article_blocks
from candleflow.llm.batches import build_list_array, counts_to_offsets
from candleflow.llm.html_blocks import page_blocks
from candleflow.llm.rows import text_or_empty
from candleflow.llm.shards import Shards, load_shard, save_shard, apply_global_counts
from candleflow.llm.suffix_array import max_covering_count, count_substring_documents
from candleflow.llm.words import (
    WHITESPACE_LOWERCASE_TABLE,
    TokenizedTexts,
    combine_hashes,
)
from candleflow.operators.skew import join_lookup
from candleflow.runtime import save_with_metrics, scratch_table, new_work_folder

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "tags": pa.string(),
        "slot": pa.uint64(),
        "article": pa.int32(),
        "in_main": pa.bool_(),
        "is_title": pa.bool_(),
        "is_furniture": pa.bool_(),
        "shared_depth": pa.int32(),
    }
)
_VOTES_SCHEMA = """shard STRING, host BIGINT, key BIGINT, is_slot BOOLEAN, in_content BOOLEAN,
    pages DOUBLE, repeating DOUBLE, covered ARRAY<BIGINT>"""
_EXTRACTED_SCHEMA = (
    "page_id BIGINT, url STRING, text STRING, n_blocks BIGINT, n_repeated BIGINT"
)

# Minimum fraction of a block's words, or of the pages with a slot, that must be repeated.
_MIN_COVERAGE_RATIO = 0.8
# The substring hashes are larger than the pages themselves, so they are shuffled in several passes.
_NUM_PASSES = 3


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying repeated text as boilerplate.

    Boilerplate is at least ``length`` tokens long and occurs on at least ``min_pages`` pages, or
    ``min_article_pages`` inside a marked-up article. Unless its whole layout slot is boilerplate,
    it must also occur on ``page_share`` of the host's pages. A suffix array covers up to
    ``shard_pages`` pages or about ``shard_bytes`` of HTML; these two settings limit memory usage
    and do not affect the result.
    """

    length: int = 8
    min_pages: int = 2
    min_article_pages: int = 5
    page_share: float = 0.6
    shard_pages: int = 10_000
    shard_bytes: int = 4 << 20


def extract_main_text(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Extract the main text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` (the retained blocks in page order, joined by blank
    lines), ``n_chars``, ``n_blocks`` (all blocks) and ``n_repeated`` (blocks removed as repeated).

    Null or empty HTML produces an empty text, and malformed or very long markup is parsed on a
    best-effort basis. A page without a host is evaluated on its own. Duplicate pages and rows each
    get the same text as a single instance would. Other columns are not read.
    """

    def compute_shard_votes(path: str, global_counts: pa.Array) -> dict:
        return _compute_votes(
            path,
            _load_blocks_with_page_counts(path, global_counts, config.length),
            config.length,
        )

    def extract_shard_texts(path: str, boilerplate_ids: pa.Array) -> dict:
        return _assemble_page_texts(
            load_shard(path)["pages"],
            boilerplate_ids.flatten().to_numpy(),
            config.length,
        )

    shards, totals = _shard_and_count_substrings(pages, config)
    votes = scratch_table(
        shards.map(compute_shard_votes, _VOTES_SCHEMA, totals), "votes"
    )
    boilerplate = join_lookup(
        votes, _find_boilerplate_keys(votes, config), ["key"], spread_by=["shard"]
    )
    return (
        shards.map(
            extract_shard_texts, _EXTRACTED_SCHEMA, (boilerplate, F.col("covered"))
        )
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .select("page_id", "url", "text", "n_chars", "n_blocks", "n_repeated")
    )


def _shard_and_count_substrings(
    pages: DataFrame, config: BoilerplateConfig
) -> tuple[Shards, tuple[DataFrame, Column]]:
    """Parse the pages into shards and count, per host, the pages that contain each substring."""
    work_dir = new_work_folder(pages.sparkSession, "pages")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_slice in _compute_shard_slices(batch["html"], config):
                parsed = _parsed(batch[shard_slice])
                counts = _TokenStream(parsed, config.length).counts()
                path = save_shard(
                    work_dir, {"pages": parsed, "counts": pa.array(counts)}
                )
                yield pa.record_batch({"shard": [path], "keys": [len(counts)]})

    def load_key_counts(path: str) -> tuple[np.ndarray, np.ndarray]:
        shard = load_shard(path)
        return (
            _TokenStream(shard["pages"], config.length).distinct_keys(),
            shard["counts"].to_numpy(),
        )

    manifest, metrics = save_with_metrics(
        _with_host_hash(pages).mapInArrow(write_shards, "shard STRING, keys BIGINT"),
        partial(scratch_table, name="shards"),
        shards=F.count("*"),
        keys=F.zeroifnull(F.sum("keys")),
    )
    shards = Shards(manifest, metrics["shards"])
    return shards, shards.totals(load_key_counts, metrics["keys"], _NUM_PASSES)


def _with_host_hash(pages: DataFrame) -> DataFrame:
    """Add ``host``, a hash of the hostname, or of the HTML if the URL has no hostname."""
    page_id = F.col("page_id").cast("bigint")
    html = F.make_valid_utf8(text_or_empty("html"))
    hostname = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
    host = F.when(hostname != "", F.xxhash64(hostname)).otherwise(
        F.xxhash64(F.lit("/"), "html")
    )
    return pages.select(page_id, "url", host.alias("host"), html.alias("html"))


def _compute_shard_slices(html: pa.Array, config: BoilerplateConfig) -> list[slice]:
    end_offsets = np.cumsum(pc.binary_length(html).to_numpy(), dtype=np.int64)
    shard_ids = (
        np.arange(len(html)) // config.shard_pages + end_offsets // config.shard_bytes
    )
    boundaries = [*np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist(), len(html)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def _parsed(batch: pa.RecordBatch) -> pa.StructArray:
    blocks = pa.array(
        map(page_blocks, batch["html"].to_pylist()), pa.list_(_BLOCK_TYPE)
    )
    return batch.drop_columns("html").append_column("blocks", blocks).to_struct_array()


def _build_block_table(pages: pa.StructArray) -> pd.DataFrame:
    """Return one row per block, with ``page``, ``host`` and a ``words`` count but no text."""
    fields = pages.field("blocks").flatten()
    page_indices = pc.list_parent_indices(pages.field("blocks"))
    columns = {
        name: fields.field(name)
        for name in _BLOCK_TYPE.names
        if name not in ("text", "tags")
    }
    columns |= {"page": page_indices, "host": pages.field("host").take(page_indices)}
    columns["words"] = pc.add(pc.count_substring(fields.field("text"), " "), 1)
    return pa.table(columns).to_pandas(use_threads=False)


class _TokenStream:
    """The tag and word tokens of a shard's pages, each hashed with its host and layout slot.

    Including the slot prevents a headline quoted in a menu, or a lead paragraph quoted in a teaser,
    from counting as repeated text.
    """

    def __init__(self, pages: pa.StructArray, length: int):
        self.length = length
        self.blocks = _build_block_table(pages)
        fields = pages.field("blocks").flatten()
        tagged_texts = pc.binary_join_element_wise(
            fields.field("tags"), fields.field("text"), " "
        )
        self.words = TokenizedTexts(tagged_texts, WHITESPACE_LOWERCASE_TABLE)
        page_indices = self.blocks["page"].to_numpy()
        host_hashes = self.blocks["host"].to_numpy()
        self.slots = combine_hashes(
            host_hashes.view(np.uint64), self.blocks["slot"].to_numpy()
        )
        self.tokens = self.words.quick_hashes() ^ np.repeat(
            self.slots, self.words.counts
        )
        self.page = np.repeat(page_indices.astype(np.int32), self.words.counts)
        self.openings = self.words.offsets[
            np.flatnonzero(np.diff(page_indices, prepend=-1))
        ]

    @cached_property
    def starts(self) -> np.ndarray:
        """Start positions of the substrings that fit within one page, excluding its first token."""
        padded_pages = np.append(self.page, np.full(self.length - 1, -1, np.int32))
        is_within_page = padded_pages[self.length - 1 :] == self.page
        is_within_page[self.openings] = False
        return np.flatnonzero(is_within_page)

    @cached_property
    def keys(self) -> np.ndarray:
        """The hash of the substring at each start position, used to match it across shards."""
        padded = np.append(self.tokens, np.zeros(self.length, np.uint64))
        shifted = (
            padded[shift : shift + len(self.tokens)] for shift in range(self.length)
        )
        return combine_hashes(*shifted)[self.starts]

    def distinct_keys(self) -> np.ndarray:
        """Return the distinct keys in ascending order."""
        keys = np.sort(self.keys)
        return np.append(keys[:1], keys[1:][keys[1:] != keys[:-1]])

    def counts(self) -> np.ndarray:
        """For each distinct key, count the pages in this shard that contain its substring."""
        encoded = pa.array(self.tokens).dictionary_encode()
        codes = encoded.indices.to_numpy().copy()
        codes[self.openings] = len(encoded.dictionary) + np.arange(len(self.openings))
        page_counts = count_substring_documents(codes, self.page, self.length)[
            self.starts
        ]
        distinct_keys = self.distinct_keys()
        is_shared = page_counts > 1
        counts = np.ones(len(distinct_keys), np.int32)
        counts[np.searchsorted(distinct_keys, self.keys[is_shared])] = page_counts[
            is_shared
        ]
        return counts

    def at_starts(self, counts: np.ndarray) -> np.ndarray:
        """Expand per-key ``counts`` to the count of the substring starting at each token."""
        is_shared = counts > 1
        position_counts = np.ones(len(self.tokens), np.int64)
        key_indices = pc.index_in(self.keys, pa.array(self.distinct_keys()[is_shared]))
        position_counts[self.starts] = np.append(counts[is_shared], 1)[
            key_indices.fill_null(-1).to_numpy()
        ]
        return position_counts


def _load_blocks_with_page_counts(
    path: str, global_counts: pa.Array, length: int
) -> pd.DataFrame:
    """Load a shard's blocks with ``sharing``, the number of pages that have most of their words.

    The returned ``slot`` includes the host. ``passage`` is a key common to all occurrences of a
    repeated block, even if they differ in a detail such as a date or a name.
    """
    shard = load_shard(path)
    stream = _TokenStream(shard["pages"], length)
    page_counts = stream.at_starts(
        apply_global_counts(shard["counts"].to_numpy(), global_counts)
    )

    block_ids = stream.words.owner
    word_counts = stream.blocks["words"].to_numpy()
    is_word = (
        np.arange(len(block_ids)) >= (stream.words.offsets[1:] - word_counts)[block_ids]
    )
    radix = page_counts.max(initial=0) + 1
    sorted_counts = (
        np.sort((block_ids * radix + max_covering_count(page_counts, length))[is_word])
        % radix
    )
    block_page_counts = sorted_counts[
        counts_to_offsets(word_counts)[1:]
        - np.ceil(_MIN_COVERAGE_RATIO * word_counts).astype(np.int64)
    ]

    start_block_ids = block_ids[stream.starts]
    min_keys = np.full(len(word_counts), np.iinfo(np.uint64).max, np.uint64)
    is_common = (
        page_counts[stream.starts] >= np.maximum(block_page_counts, 2)[start_block_ids]
    )
    np.minimum.at(min_keys, start_block_ids[is_common], stream.keys[is_common])
    passage_keys = combine_hashes(
        stream.slots, min_keys, block_page_counts.astype(np.uint64)
    )
    return stream.blocks.assign(
        sharing=block_page_counts,
        slot=stream.slots.view(np.int64),
        passage=passage_keys.view(np.int64),
    )


def _compute_votes(path: str, blocks: pd.DataFrame, length: int) -> dict:
    """Aggregate a shard's page votes per host, slot and repeated passage, identified by ``key``.

    Each page's vote is divided by its number of copies, estimated as the number of pages that share
    its rarest long block. ``pages`` is the weighted count of pages with the key, and ``repeating``
    counts those where its text occurs more often than the page's copies account for. ``covered``
    lists the blocks to remove if the key is classified as boilerplate.
    """
    content_counts = blocks["sharing"].mask(blocks["is_furniture"])
    n_copies = (
        content_counts.where(blocks["words"] >= length)
        .groupby(blocks["page"])
        .transform("min")
    )
    n_copies = n_copies.fillna(
        content_counts.groupby(blocks["page"]).transform("min")
    ).fillna(1)
    blocks = blocks.assign(
        pages=1 / n_copies,
        repeated=blocks["words"] * (blocks["sharing"] > n_copies),
        in_content=blocks["in_main"] | (blocks["article"] > 0),
        is_covered=blocks["sharing"] > 1,
        is_slot=False,
    )
    keyed_blocks = pd.concat(
        [
            blocks.assign(key=blocks["host"], in_content=False, is_covered=False),
            blocks.assign(key=blocks["slot"], is_slot=True),
            blocks.assign(key=blocks["passage"])[blocks["is_covered"]],
        ]
    )
    group_cols = ["host", "key", "is_slot", "in_content"]
    by_page = keyed_blocks.groupby([*group_cols, "page"]).agg(
        {"pages": "first", "words": "sum", "repeated": "sum"}
    )
    is_repeated = by_page["repeated"] >= _MIN_COVERAGE_RATIO * by_page["words"]
    by_page = by_page[["pages"]].assign(repeating=by_page["pages"] * is_repeated)
    votes = by_page.groupby(group_cols).sum().reset_index()
    group_ids = (
        keyed_blocks.groupby(group_cols)
        .ngroup()[keyed_blocks["is_covered"]]
        .sort_values()
    )
    covered = build_list_array(
        group_ids.to_numpy(), group_ids.index.to_numpy(), len(votes)
    )
    return {"shard": pa.repeat(path, len(votes)), **dict(votes), "covered": covered}


def _find_boilerplate_keys(votes: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """Return the ``key`` of each slot and passage that host-wide votes classify as boilerplate."""
    sums = (F.round(F.sum(name), 6).alias(name) for name in ("pages", "repeating"))
    totals = votes.groupBy("host", "key", "is_slot", "in_content").agg(*sums)
    host_totals = totals.filter("key = host").select(
        "host", F.col("pages").alias("host_pages")
    )
    min_pages = F.when(F.col("in_content"), config.min_article_pages).otherwise(
        config.min_pages
    )
    candidates = join_lookup(
        totals.filter(F.col("repeating") >= min_pages),
        host_totals,
        ["host"],
        spread_by=["key"],
    )
    threshold = F.when(F.col("is_slot"), _MIN_COVERAGE_RATIO * F.col("pages"))
    threshold = threshold.otherwise(config.page_share * F.col("host_pages"))
    return (
        candidates.filter(F.col("repeating") >= F.round(threshold, 6))
        .select("key")
        .distinct()
    )


def _assemble_page_texts(
    pages: pa.StructArray, boilerplate_ids: np.ndarray, length: int
) -> dict:
    blocks = _build_block_table(pages)
    blocks = blocks.assign(number=blocks.index, is_long=blocks["words"] >= length)
    page_indices = blocks["page"].to_numpy()
    is_repeated = blocks.index.isin(boilerplate_ids)
    candidates = blocks[~is_repeated & ~blocks["is_furniture"]]
    depths = blocks["shared_depth"].tolist()
    positions = list(
        map(
            BlockPosition,
            *(candidates[name].tolist() for name in BlockPosition._fields),
        )
    )
    is_kept = np.zeros(len(blocks), bool)
    for start, end in pairwise(
        np.searchsorted(candidates["page"], np.arange(len(pages) + 1))
    ):
        is_kept[
            [
                position.number
                for position in select_article_blocks(positions[start:end], depths)
            ]
        ] = True

    kept_texts = pages.field("blocks").flatten().field("text").filter(is_kept)
    return {
        "page_id": pages.field("page_id"),
        "url": pages.field("url"),
        "text": pc.binary_join(
            build_list_array(page_indices[is_kept], kept_texts, len(pages)), "\n\n"
        ),
        "n_blocks": np.bincount(page_indices, minlength=len(pages)),
        "n_repeated": np.bincount(page_indices[is_repeated], minlength=len(pages)),
    }
