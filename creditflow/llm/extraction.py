"""Extract the main text of web pages using a suffix array over each host's pages.

Boilerplate that can be identified from markup is removed first (``html_blocks``). The rest of a host's template is
detected by repetition: the token streams of its pages are concatenated into a suffix array, where each interval of
suffixes starting with the same *phrase* (word n-gram) gives the number of distinct pages containing that phrase. Text
covered by phrases that occur on most of the host's pages is removed, and the unique runs are kept.

Pages are partitioned into bins of bounded size. Small hosts share a bin, while a large host is split across many. A
phrase that is frequent across a host is frequent in at least one of its bins, so the per-bin suffix arrays generate
candidate phrases, which are then counted over all of the host's pages.

A template used by only one section of a host occurs on too few pages to be detected this way. On pages without article
markup, whole blocks are therefore also counted per host and removed if they occur on a minimum number of pages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from creditflow.llm.arrays import (
    RaggedArray,
    mark_run_starts,
    build_span_mask,
    distinct,
    find,
    concat_ranges,
    find_runs,
    build_suffix_array,
)
from creditflow.llm.hashing import (
    normalize_texts,
    make_translation_table,
    hash_windows,
    hash_words,
    mix,
    find_word_bounds,
)
from creditflow.llm.html_blocks import extract_candidate_blocks
from creditflow.llm.tasks import ROW_OVERHEAD_BYTES, map_text, sanitize_text
from creditflow.operators.joins import join_lookup
from creditflow.storage import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_BLOCK_SEPARATOR = "\n"
_TOKEN_TRANSLATION_TABLE = make_translation_table(_BLOCK_SEPARATOR)


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for classifying a phrase of ``phrase_tokens`` words as part of a host's template.

    The phrase must occur on at least ``pages`` of the host's pages and on more than ``share`` of them. Inside article
    markup, where repeated text is more likely to be a quotation, it must also meet ``article_pages`` and
    ``article_share``.

    On pages without article markup, whole blocks that occur on at least ``block_pages`` such pages of the host are
    removed regardless of share, provided the block or run of consecutive blocks is at least one phrase long.
    """

    phrase_tokens: int = 6
    pages: int = 2
    share: float = 0.5
    article_pages: int = 5
    article_share: float = 0.8
    block_pages: int = 10


def extract_main_text(
    pages: DataFrame, config: TemplateConfig = TemplateConfig(), bin_bytes: int = 2**22
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_template_words`` (repeated words removed) for each input row.

    ``text`` is the article's blocks in page order, joined by single spaces; it is empty for null or empty ``html``.
    If all of a page's words, or most of its marked-up article, are repeated, the page is treated as a duplicate article
    and keeps its text. Repeated blocks are also kept if they make up most of a page whose other blocks are short or
    near-duplicates of repeated ones. A page whose URL is null or has no host is treated as its own host. Every row is
    a page, even if ids are null or duplicated. Other columns are ignored, and empty input returns no rows.
    ``bin_bytes`` is the target HTML size of a bin, whose text a task holds in memory at once.
    """
    hostname = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    host_key = when(hostname.isNull(), xxhash64("page_id", "html")).otherwise(
        xxhash64(hostname)
    )
    keyed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        "html",
        host_key.alias("host"),
    )

    page_bytes = zeroifnull(octet_length("html")) + ROW_OVERHEAD_BYTES
    host_sizes = keyed_pages.groupBy("host").agg(
        F.sum(page_bytes).alias("bytes"), F.count("*").alias("host_pages")
    )
    host_sizes = materialize(host_sizes, "host-sizes")
    num_bins = math.ceil((host_sizes.agg(F.sum("bytes")).first()[0] or 1) / bin_bytes)
    num_splits = least(ceil(col("bytes") * 4 / bin_bytes), lit(num_bins))
    host_splits = host_sizes.select("host", "host_pages", num_splits.alias("parts"))
    large_hosts = materialize(host_splits.filter(col("parts") > 1), "large-hosts")

    def add_split_counts(df: DataFrame) -> DataFrame:
        return join_lookup(df, large_hosts, ["host"]).fillna(
            {"parts": 1, "host_pages": 0}
        )

    def assign_bin(salt: Column) -> Column:
        return ((pmod("host", lit(num_bins)) + salt) % num_bins).alias("bin")

    def replicate_to_host_bins(phrases: DataFrame) -> DataFrame:
        replicated = add_split_counts(phrases).withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        return replicated.select(*phrases.columns, assign_bin(col("part")))

    parsed_page = map_text(
        sanitize_text("html"), _parse_pages, "blocks string, declared boolean"
    ).alias("page")
    page_bin = assign_bin(pmod(xxhash64("page_id", "url"), col("parts")))
    # All four passes over the pages reuse this shuffle's output, so each page is parsed only once.
    binned_pages = (
        add_split_counts(keyed_pages.select("page_id", "url", "host", parsed_page))
        .select("page_id", "url", "host", "host_pages", "page.*", page_bin)
        .repartition("bin")
    )

    def cogroup_with_pages(phrases: DataFrame):
        return binned_pages.groupBy("bin").cogroup(phrases.groupBy("bin"))

    candidates = (
        binned_pages.groupBy("bin")
        .applyInArrow(
            lambda rows: _TokenizedBin(rows, config).propose(),
            "host long, phrase long, surplus double",
        )
        .groupBy("host", "phrase")
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") >= config.share / 2)
    )
    phrase_counts = cogroup_with_pages(
        replicate_to_host_bins(candidates.drop("surplus"))
    ).applyInArrow(
        lambda rows, phrases: _TokenizedBin(
            _filter_by_hosts(rows, phrases), config
        ).count(phrases),
        "host long, phrase long, holders long, pages long",
    )
    doc_freq = F.sum("holders")
    share = F.sum("holders") / F.sum("pages")
    phrase_flags = phrase_counts.groupBy("host", "phrase").agg(
        ((doc_freq >= config.pages) & (share > config.share)).alias("common"),
        ((doc_freq >= config.article_pages) & (share > config.article_share)).alias(
            "in_articles"
        ),
    )
    repeated_blocks = (
        binned_pages.groupBy("bin")
        .applyInArrow(
            lambda rows: _TokenizedBin(
                rows.filter(pc.invert(rows["declared"])), config
            ).count_blocks(),
            "host long, block_key long, holders long, bin long",
        )
        .withColumn("holders", doc_freq.over(Window.partitionBy("host", "block_key")))
        .filter(col("holders") >= config.block_pages)
        .select("block_key", "bin")
    )
    boilerplate = replicate_to_host_bins(phrase_flags.filter("common")).unionByName(
        repeated_blocks, allowMissingColumns=True
    )
    return cogroup_with_pages(boilerplate).applyInArrow(
        lambda rows, boilerplate: _TokenizedBin(rows, config).keep_unique_runs(
            boilerplate
        ),
        "page_id long, url string, text string, n_template_words long",
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    parsed = [extract_candidate_blocks(html) for html in pages.to_pylist()]
    blocks = [
        "".join(block + _BLOCK_SEPARATOR for block in page_blocks)
        for page_blocks, _ in parsed
    ]
    return pa.StructArray.from_arrays(
        [blocks, [has_article for _, has_article in parsed]], ["blocks", "declared"]
    )


def _filter_by_hosts(rows: pa.Table, phrases: pa.Table) -> pa.Table:
    return rows.filter(pc.is_in(rows["host"], phrases["host"].unique()))


class _TokenizedBin:
    """Token streams for the pages in one bin. Token hashes include the host, so hosts never share a phrase."""

    def __init__(self, rows: pa.Table, config: TemplateConfig):
        self._rows = rows
        self._template = config
        self._width = config.phrase_tokens
        self._hosts = rows["host"].to_numpy()
        self._texts = RaggedArray.from_texts(rows["blocks"])
        self._words = hash_words(normalize_texts(self._texts, _TOKEN_TRANSLATION_TABLE))
        self._page = self._words.row_numbers()
        self._tokens = mix(self._words.values ^ self._hosts.view(np.uint64)[self._page])
        self._phrases = hash_windows(self._tokens, self._width).view(np.int64)
        self._phrase_counts = np.maximum(self._words.lengths - self._width + 1, 0)

    def propose(self) -> pa.Table:
        """Return candidate phrases that may be frequent on their host, even if it has only one page in this bin.

        ``surplus`` is the phrase's document frequency in this bin minus half the required share of the host's pages in
        the bin, divided by the host's total page count. A frequent phrase's surpluses sum to at least the other half,
        so phrases unique to a single page need not be replicated to every bin.
        """
        share = self._template.share
        bin_pages = self._pages_of(self._hosts)
        host_pages = np.maximum(self._rows["host_pages"].to_numpy(), bin_pages)
        cutoff = np.where(
            host_pages > bin_pages,
            share / 2 * bin_pages,
            np.maximum(share * bin_pages, self._template.pages - 1),
        )
        allow_singleton = np.zeros(len(self._tokens), bool)
        allow_singleton[
            concat_ranges(self._words.starts, self._phrase_counts * (cutoff < 1))
        ] = True

        page_ends = self._words.offsets[1:]
        stream = np.insert(
            (self._tokens >> 1).view(np.int64),
            page_ends,
            -1 - np.arange(len(page_ends)),
        )
        suffixes = build_suffix_array(stream, self._width)
        is_run_start = mark_run_starts(
            *(
                stream.take(suffixes + offset, mode="clip")
                for offset in range(self._width)
            )
        )
        is_candidate = (
            ~(is_run_start & np.roll(is_run_start, -1))
            | np.insert(allow_singleton, page_ends, False)[suffixes]
        )
        positions = np.insert(np.arange(len(self._tokens)), page_ends, -1)[
            suffixes[is_candidate]
        ]
        phrase_starts = positions[is_run_start[is_candidate]]
        doc_freq = self._distinct_pages(
            np.cumsum(is_run_start[is_candidate]) - 1, positions, len(phrase_starts)
        )
        page_idx = self._page[phrase_starts]
        surplus = (doc_freq - share / 2 * bin_pages[page_idx]) / host_pages[page_idx]
        phrases = pa.table(
            {
                "host": self._hosts[page_idx],
                "phrase": self._phrases[phrase_starts],
                "surplus": surplus,
            }
        )
        return phrases.filter(doc_freq > cutoff[page_idx])

    def count(self, phrases: pa.Table) -> pa.Table:
        """Return each candidate phrase's document frequency and its host's page count within this bin."""
        phrases = phrases.select(["host", "phrase"]).sort_by("phrase")
        doc_freq = self._distinct_pages(*self._occurrences(phrases), len(phrases))
        bin_pages = self._pages_of(phrases["host"].to_numpy())
        return phrases.append_column("holders", [doc_freq]).append_column(
            "pages", [bin_pages]
        )

    def count_blocks(self) -> pa.Table:
        """Return each block key's document frequency within this bin."""
        first_token, _, keys = self._blocks()
        positions = np.tile(first_token, len(keys))
        keys, first_idx, key_idx = np.unique(
            keys.ravel(), return_index=True, return_inverse=True
        )
        doc_freq = self._distinct_pages(key_idx, positions, len(keys))
        rows = self._rows.select(["host", "bin"]).take(self._page[positions[first_idx]])
        return pa.table(
            {
                "host": rows["host"],
                "block_key": keys,
                "holders": doc_freq,
                "bin": rows["bin"],
            }
        )

    def keep_unique_runs(self, boilerplate: pa.Table) -> pa.Table:
        """Remove runs of template text that span a whole block or at least one phrase, then remove repeated blocks.

        Shorter runs are kept because they occur where a template phrase overlaps the article's first or last words.
        """
        phrases = boilerplate.filter(boilerplate["phrase"].is_valid()).sort_by("phrase")
        phrase_idx, positions = self._occurrences(phrases)
        has_article = self._rows["declared"].to_numpy()
        positions = positions[
            phrases["in_articles"].to_numpy()[phrase_idx]
            | ~has_article[self._page[positions]]
        ]
        is_repeated = build_span_mask(
            len(self._tokens), positions, positions + self._width
        )

        normalized = normalize_texts(
            self._texts, bytes.maketrans(_BLOCK_SEPARATOR.encode(), b" ")
        )
        word_starts, word_ends = find_word_bounds(normalized)
        is_block_end = self._texts.values[word_ends] == ord(_BLOCK_SEPARATOR)
        run_starts, run_ends = find_runs(
            is_repeated, np.cumsum(is_block_end) - is_block_end
        )
        is_removable = (is_block_end[run_starts - 1] & is_block_end[run_ends - 1]) | (
            run_ends - run_starts >= self._width
        )
        drop_mask = is_repeated & np.repeat(is_removable, run_ends - run_starts)
        drop_counts = self._per_page(drop_mask)
        word_counts = self._words.lengths
        is_duplicate = np.where(
            has_article, 2 * drop_counts > word_counts, drop_counts == word_counts
        )
        if len(block_keys := boilerplate["block_key"].drop_null()):
            drop_mask |= self._in_repeated_blocks(
                block_keys.to_numpy(), ~drop_mask & ~has_article[self._page]
            )
        drop_mask &= ~is_duplicate[self._page]

        cleaned = normalized.keep(
            ~build_span_mask(
                len(normalized.values), word_starts[drop_mask], word_ends[drop_mask] + 1
            )
        )
        text = pc.ascii_rtrim(cleaned.to_binary().cast(pa.string()), " ")
        counts = self._per_page(drop_mask)
        return pa.table(
            {
                "page_id": self._rows["page_id"],
                "url": self._rows["url"],
                "text": text,
                "n_template_words": counts,
            }
        )

    def _blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's first and last token index, and three rows of keys: whole block, first and last phrase."""
        _, word_ends = find_word_bounds(
            normalize_texts(self._texts, _TOKEN_TRANSLATION_TABLE)
        )
        last_token = np.flatnonzero(
            self._texts.values[word_ends] == ord(_BLOCK_SEPARATOR)
        )
        lengths = np.diff(last_token, prepend=-1)
        first_token = last_token - lengths + 1
        is_long = lengths >= self._width
        positional_hashes = mix(
            self._tokens + mix(concat_ranges(np.zeros_like(first_token), lengths))
        )
        keys = np.tile(
            np.add.reduceat(positional_hashes, first_token).view(np.int64), (3, 1)
        )
        keys[1:, is_long] = (
            self._phrases[first_token[is_long]],
            self._phrases[last_token[is_long] - self._width + 1],
        )
        return first_token, last_token, keys

    def _in_repeated_blocks(
        self, repeated_keys: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Mark ``eligible`` tokens in runs of repeated blocks at least one phrase long, except in duplicate articles.

        A block with a frequent prefix or suffix may be a near-duplicate, so it does not count as original content.
        """
        first_token, last_token, keys = self._blocks()
        exact_match, prefix_match, suffix_match = np.isin(keys, repeated_keys)
        is_repeated = eligible & np.repeat(exact_match, last_token - first_token + 1)
        run_starts, run_ends = find_runs(is_repeated, self._page)
        is_repeated &= np.repeat(
            run_ends - run_starts >= self._width, run_ends - run_starts
        )

        any_match = (
            exact_match
            | (prefix_match & eligible[first_token])
            | (suffix_match & eligible[last_token])
        )
        is_original = ~any_match & (
            np.add.reduceat(eligible, first_token) >= self._width
        )
        is_duplicate = (self._per_page(first_token[is_original]) == 0) & (
            2 * self._per_page(is_repeated) > self._per_page(eligible)
        )
        return is_repeated & ~is_duplicate[self._page]

    def _per_page(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(self._page[tokens], minlength=len(self._hosts))

    def _occurrences(self, phrases: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index in ``phrases`` and start position of each occurrence. ``phrases`` must be sorted."""
        positions = concat_ranges(self._words.starts, self._phrase_counts)
        phrase_idx, found = find(phrases["phrase"].to_numpy(), self._phrases[positions])
        return phrase_idx[found], positions[found]

    def _distinct_pages(
        self, phrase_idx: np.ndarray, positions: np.ndarray, num_phrases: int
    ) -> np.ndarray:
        return np.bincount(
            distinct(phrase_idx << 32 | self._page[positions]) >> 32,
            minlength=num_phrases,
        )

    def _pages_of(self, hosts: np.ndarray) -> np.ndarray:
        sorted_hosts = np.sort(self._hosts)
        return np.searchsorted(sorted_hosts, hosts, side="right") - np.searchsorted(
            sorted_hosts, hosts
        )
