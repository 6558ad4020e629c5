"""Extract the main text of web pages, learning each host's template from its pages.

Some boilerplate, such as scripts and ``<nav>``, can be identified from markup. The rest can only be
detected by repetition across pages. A suffix array over the concatenated token streams of a host's
pages finds long token runs (n-grams) shared by many distinct pages. Blocks covered by these runs
are removed, and the remaining unique runs form the main text.

Cohorts are size-bounded batches of pages and do not affect the result. Page counts for all runs,
including those seen once, are summed per host in hashed counters. The sums can only overestimate,
so there are no false negatives. Runs whose counters meet the threshold are then counted exactly
across the whole host.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    mix64,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    find_run_starts,
    split_batches_by_size,
    rebatch_by_key,
    hash_words,
)
from tillhouse.llm.corpus import broadcast_if_small, text_or_empty, workspace
from tillhouse.llm.html_blocks import (
    IN_ARTICLE,
    IN_MAIN,
    NAMED_MAIN,
    Block,
    split_blocks,
)
from tillhouse.llm.suffixes import sort_suffixes
from tillhouse.scratch import materialize, materialize_result

COHORT_BYTES = 1 << 20

_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "marks": pa.int32(),
        "is_link": pa.bool_(),
        "is_title": pa.bool_(),
    }
)
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
# Each host's counters are split into banks so that an index within a bank fits in two bytes.
_COUNTERS_PER_BANK = 1 << 16


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying text as part of a host's template.

    A run of ``run_tokens`` tokens must occur on at least ``pages`` distinct pages, and on either
    a fraction ``share`` of the host's pages or ``many_pages`` pages. The stricter ``main_``
    thresholds apply to text marked up as main content. A block is dropped if such runs cover at
    least a fraction ``coverage`` of its words.
    """

    run_tokens: int = 8
    pages: int = 2
    share: float = 0.25
    main_pages: int = 4
    main_share: float = 0.85
    coverage: float = 0.75
    many_pages: int = 100
    main_many_pages: int = 1000

    @property
    def limits(self) -> list[tuple[int, float, int]]:
        """``(min_pages, min_share, page_cap)`` for text outside and then inside main content."""
        return [
            (self.pages, self.share, self.many_pages),
            (self.main_pages, self.main_share, self.main_many_pages),
        ]


def extract_main_text(
    pages: DataFrame,
    template: TemplateThresholds = TemplateThresholds(),
    cohort_bytes: int = COHORT_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` (blocks joined by blank lines) per input row.

    Null or empty HTML produces empty text, and HTML is never truncated. Pages without a host are
    grouped together. Pages with the same main text count once, so duplicate pages and rows retain
    their text. Ids are passed through unchanged, and empty input returns no rows.
    ``cohort_bytes`` does not affect the result.
    """
    host = F.xxhash64(
        F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    ).alias("host")
    pages = pages.select("page_id", "url", host, text_or_empty("html").alias("html"))
    passthrough_ddl = pages.select("page_id", "url").schema.toDDL()
    blocks_ddl = "blocks array<struct<text: string, marks: int, is_link: boolean, is_title: boolean>>"
    main_blocks = F.filter("blocks", lambda block: block["marks"] > 0)
    derived_cols = {
        "page": F.xxhash64("host", "blocks"),
        # Deduplication key shared by pages that differ only outside their main content.
        "owner": F.xxhash64(
            F.when(F.size(main_blocks) > 0, main_blocks).otherwise(F.col("blocks"))
        ),
        "bytes": F.octet_length(F.array_join("blocks.text", " ")),
    }
    with workspace(pages.sparkSession):
        parsed = pages.mapInArrow(
            _split_pages, f"{passthrough_ddl}, host bigint, {blocks_ddl}"
        )
        parsed = materialize_result(parsed.withColumns(derived_cols))
        template_runs = materialize_result(
            _find_template_runs(parsed, template, cohort_bytes)
        )

    affected = broadcast_if_small(template_runs.select("page"))
    annotated = parsed.join(affected, "page", "left_semi").join(
        template_runs, "page", "left"
    )
    return (
        annotated.unionByName(
            parsed.join(affected, "page", "left_anti"), allowMissingColumns=True
        )
        .select("page_id", "url", "blocks", "loose", "strict")
        .mapInArrow(
            partial(_extract_pages, template=template),
            f"{passthrough_ddl}, text string",
        )
    )


def extract_host_texts(
    pages: Sequence[Sequence[Block]],
    template: TemplateThresholds = TemplateThresholds(),
) -> list[str]:
    """Extract the main text of each page of a single host, in memory."""
    distinct_pages = list(dict.fromkeys(tuple(page) for page in pages if page))
    keep_flags = iter(
        ~_template_block_mask(distinct_pages, template) if distinct_pages else ()
    )
    texts = {
        page: _select_main_text([block for block in page if next(keep_flags)])
        for page in distinct_pages
    }
    return [texts.get(tuple(page), "") for page in pages]


class _TokenStream:
    """Concatenated tokens of non-empty pages, salted by host so runs do not match across hosts."""

    def __init__(
        self, pages: pa.ListArray, run: int, hosts: np.ndarray | None = None
    ) -> None:
        blocks = pages.flatten()
        self.run = run
        self.in_main = blocks.field("marks").to_numpy() > 0
        word_hashes, self.counts = hash_words(blocks.field("text"))

        # Encode each block as a start marker, its words and end markers. Outside main content, end
        # markers pad short blocks to a full run. Each page ends with a unique sentinel.
        lengths = np.where(
            self.in_main, self.counts + 2, np.maximum(self.counts + 2, run)
        )
        first_blocks = lengths_to_offsets(pages.value_lengths().to_numpy())
        lengths[first_blocks[1:] - 1] += 1
        block_offsets = lengths_to_offsets(lengths)
        self.word_places = concat_ranges(block_offsets[:-1] + 1, self.counts)
        self.page_bounds = block_offsets[first_blocks]
        self.page = np.repeat(np.arange(len(pages)), np.diff(self.page_bounds))
        self.tokens = np.ones(block_offsets[-1], np.uint64)
        self.tokens[block_offsets[:-1]] = 0
        self.tokens[self.word_places] = word_hashes
        self.tokens[self.page_bounds[1:] - 1] = np.arange(2, len(pages) + 2)
        if hosts is not None:
            self.tokens += hosts.view(np.uint64)[self.page]

    def fits(self) -> np.ndarray:
        """Return a mask of start positions whose run ends within the same page."""
        return np.arange(len(self.tokens)) + self.run < self.page_bounds[self.page + 1]

    def run_hashes(self) -> np.ndarray:
        """Return the hash of the run starting at each position."""
        hashes = mix64(np.concatenate([self.tokens, np.zeros(self.run - 1, np.uint64)]))
        width = 1
        while width < self.run:
            step = min(width, self.run - width)
            hashes = mix64(hashes[:-step] * np.uint64(3) + hashes[step:])
            width = width + step
        return hashes.view(np.int64)

    def leaves_main(self) -> np.ndarray:
        """Return a mask of start positions whose run includes a word outside the main content."""
        outside_main = np.zeros(len(self.tokens) + self.run - 1, bool)
        outside_main[self.word_places] = np.repeat(~self.in_main, self.counts)
        prefix_sums = lengths_to_offsets(outside_main)
        return prefix_sums[self.run :] > prefix_sums[: -self.run]

    def buckets(
        self, content_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the suffix array, each distinct run's offset in it, and its distinct key count."""
        content_ids = np.unique(content_keys, return_inverse=True)[1][self.page]
        suffixes, starts = sort_suffixes(self.tokens, 1, self.run)
        bucket_ids = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(suffixes))
        )
        occurrences = np.sort(bucket_ids << 32 | content_ids[suffixes])
        return (
            suffixes,
            starts,
            np.bincount(occurrences[find_run_starts(occurrences)] >> 32),
        )

    def covered(
        self, loose_starts: np.ndarray, strict_starts: np.ndarray, coverage: float
    ) -> np.ndarray:
        """Return a mask of template blocks, given the starts of runs that meet each threshold."""

        def count_covered_words(starts: np.ndarray) -> np.ndarray:
            runs_started = np.cumsum(np.bincount(starts, minlength=len(self.tokens)))
            is_covered = (
                runs_started
                > np.concatenate([np.zeros(self.run, np.int64), runs_started])[
                    : len(runs_started)
                ]
            )
            block_starts = lengths_to_offsets(self.counts)[:-1]
            return np.add.reduceat(
                is_covered[self.word_places], block_starts, dtype=np.int64
            )

        num_covered = np.where(
            self.in_main,
            count_covered_words(strict_starts),
            count_covered_words(loose_starts),
        )
        return num_covered >= coverage * self.counts


def _split_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "html"):
        blocks = [split_blocks(html) for html in batch["html"].to_pylist()]
        yield batch.drop_columns("html").append_column(
            "blocks", pa.array(blocks, pa.list_(_BLOCK_TYPE))
        )


def _find_template_runs(
    parsed: DataFrame, template: TemplateThresholds, cohort_bytes: int
) -> DataFrame:
    """Return each ``page`` with template runs and their ``loose`` and ``strict`` start offsets."""
    pages = parsed.filter("bytes > 0").select(
        "host", "page", "owner", "bytes", "blocks"
    )
    host_thresholds = materialize(_compute_host_thresholds(pages, template))
    large_hosts = broadcast_if_small(
        host_thresholds.filter("banks > 1").select("host", "banks")
    )
    pages = pages.join(large_hosts, "host", "left").fillna({"banks": 1})
    host_thresholds = broadcast_if_small(host_thresholds)
    size_kwargs = {"run": template.run_tokens, "cohort_bytes": cohort_bytes}

    counts_ddl = "host bigint, bank bigint, slots array<smallint>, pages array<int>"
    candidates = materialize(
        pages.mapInArrow(partial(_count_runs, **size_kwargs), counts_ddl)
        .join(host_thresholds.select("host", "least"), "host")
        .repartition("host", "bank")
        .sortWithinPartitions("host", "bank")
        .mapInArrow(_find_frequent_counters, "host bigint, counter bigint")
    )
    runs_ddl = (
        "host bigint, page bigint, owner bigint, at int, run bigint, counter bigint"
    )
    occurrences = materialize(
        pages.mapInArrow(
            partial(_list_runs, **size_kwargs), f"{runs_ddl}, leaves_main boolean"
        )
        .join(broadcast_if_small(candidates), ["host", "counter"], "left_semi")
        .drop("counter")
    )
    frequent_runs = materialize(
        occurrences.groupBy("host", "run")
        .agg(F.count_distinct("owner").alias("spread"))
        .join(host_thresholds, "host")
        .filter("spread >= least")
        .selectExpr(
            "host",
            "run",
            "spread >= loose AS is_loose",
            "spread >= strict AS is_strict",
        )
    )
    return (
        occurrences.join(broadcast_if_small(frequent_runs), ["host", "run"])
        .filter("is_strict OR leaves_main")
        .groupBy("page")
        .agg(
            F.collect_set(F.when(F.col("is_loose"), F.col("at"))).alias("loose"),
            F.collect_set(F.when(F.col("is_strict"), F.col("at"))).alias("strict"),
        )
    )


def _compute_host_thresholds(
    pages: DataFrame, template: TemplateThresholds
) -> DataFrame:
    """Compute per-host ``loose`` and ``strict`` thresholds, their minimum and the bank count."""

    def build_threshold(min_pages: int, min_share: float, page_cap: int) -> Column:
        return F.greatest(
            F.lit(min_pages),
            F.least(F.ceil(min_share * F.col("owners")), F.lit(page_cap)),
        )

    loose, strict = (build_threshold(*limit) for limit in template.limits)
    min_threshold = F.least(loose, strict)
    # Tokens span several bytes, so sizing by bytes keeps the mean counter well below the threshold.
    num_banks = F.ceil(F.col("bytes") / min_threshold / _COUNTERS_PER_BANK)
    return (
        pages.groupBy("host")
        .agg(F.count_distinct("owner").alias("owners"), F.sum("bytes").alias("bytes"))
        .withColumns(
            {
                "loose": loose,
                "strict": strict,
                "least": min_threshold,
                "banks": num_banks,
            }
        )
        .drop("owners", "bytes")
    )


def _tokenize_cohorts(
    batches: Iterable[pa.RecordBatch], run: int, cohort_bytes: int
) -> Iterator[tuple[pa.RecordBatch, _TokenStream, np.ndarray, np.ndarray]]:
    """Yield each cohort, its token stream, and the run hash and counter index at each position."""
    for batch in batches:
        for chunk in slice_by_weight(batch["bytes"].to_numpy(), cohort_bytes):
            cohort = batch[chunk]
            stream = _TokenStream(cohort["blocks"], run, cohort["host"].to_numpy())
            hashes = stream.run_hashes()
            num_counters = cohort["banks"].to_numpy() * _COUNTERS_PER_BANK
            yield cohort, stream, hashes, hashes % num_counters[stream.page]


def _count_runs(
    batches: Iterable[pa.RecordBatch], run: int, cohort_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct run's counter slot and page count, grouped by cohort, host and bank."""
    for cohort, stream, _, counters in _tokenize_cohorts(batches, run, cohort_bytes):
        suffixes, starts, page_counts = stream.buckets(cohort["owner"].to_numpy())
        positions = suffixes[starts]
        in_bounds = stream.fits()[positions]
        positions = positions[in_bounds]
        page_counts = page_counts[in_bounds]
        hosts = cohort["host"].to_numpy()[stream.page[positions]]
        banks, slots = np.divmod(counters[positions], _COUNTERS_PER_BANK)
        order = np.lexsort((banks, hosts))
        group_starts = find_run_starts(hosts[order], banks[order])
        offsets = np.append(group_starts, len(order)).astype(np.int32)
        yield pa.record_batch(
            {
                "host": hosts[order[group_starts]],
                "bank": banks[order[group_starts]],
                "slots": pa.ListArray.from_arrays(
                    offsets, slots[order].astype(np.int16)
                ),
                "pages": pa.ListArray.from_arrays(
                    offsets, page_counts[order].astype(np.int32)
                ),
            }
        )


def _find_frequent_counters(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the counters whose total across cohorts meets the host's minimum threshold."""
    for batch in rebatch_by_key(batches, ["host", "bank"]):
        hosts, banks, thresholds = (
            batch[name].to_numpy() for name in ("host", "bank", "least")
        )
        starts = find_run_starts(hosts, banks)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            slots, pages = (
                batch[c][start:stop].flatten().to_numpy() for c in ("slots", "pages")
            )
            frequent = np.flatnonzero(
                np.bincount(slots.view(np.uint16), pages) >= thresholds[start]
            )
            if len(frequent):
                frequent += banks[start] * _COUNTERS_PER_BANK
                yield pa.record_batch(
                    {"host": np.full(len(frequent), hosts[start]), "counter": frequent}
                )


def _list_runs(
    batches: Iterable[pa.RecordBatch], run: int, cohort_bytes: int
) -> Iterator[pa.RecordBatch]:
    for cohort, stream, hashes, counters in _tokenize_cohorts(
        batches, run, cohort_bytes
    ):
        positions = np.flatnonzero(stream.fits())
        page_idx = stream.page[positions]
        yield pa.record_batch(
            {
                **{
                    name: cohort[name].to_numpy()[page_idx]
                    for name in ("host", "page", "owner")
                },
                "at": (positions - stream.page_bounds[page_idx]).astype(np.int32),
                "run": hashes[positions],
                "counter": counters[positions],
                "leaves_main": stream.leaves_main()[positions],
            }
        )


def _extract_pages(
    batches: Iterable[pa.RecordBatch], template: TemplateThresholds
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = map(
            Block, *(field.to_pylist() for field in batch["blocks"].flatten().flatten())
        )
        sizes = batch["blocks"].value_lengths().to_pylist()
        texts = []
        for row, (size, loose, strict) in enumerate(
            zip(sizes, batch["loose"], batch["strict"])
        ):
            page = list(islice(blocks, size))
            if loose.is_valid:
                stream = _TokenStream(
                    batch["blocks"][row : row + 1], template.run_tokens
                )
                starts = loose.values.to_numpy(), strict.values.to_numpy()
                page = list(compress(page, ~stream.covered(*starts, template.coverage)))
            texts.append(_select_main_text(page))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _template_block_mask(
    pages: Sequence[Sequence[Block]], template: TemplateThresholds
) -> np.ndarray:
    """Return a mask of the template blocks across a single host's pages."""
    stream = _TokenStream(pa.array(pages, pa.list_(_BLOCK_TYPE)), template.run_tokens)
    # Pages that differ only outside their main content count as one page.
    id_by_content: dict[tuple, int] = {}
    main_contents = (
        tuple(block for block in page if block.marks) or page for page in pages
    )
    content_keys = np.array(
        [
            id_by_content.setdefault(content, len(id_by_content))
            for content in main_contents
        ]
    )
    suffixes, starts, page_counts = stream.buckets(content_keys)
    page_counts = np.repeat(page_counts, np.diff(starts, append=len(suffixes)))
    loose_starts, strict_starts = (
        suffixes[
            page_counts
            >= max(min_pages, min(math.ceil(min_share * len(id_by_content)), page_cap))
        ]
        for min_pages, min_share, page_cap in template.limits
    )
    return stream.covered(loose_starts, strict_starts, template.coverage)


def _select_main_text(blocks: Sequence[Block]) -> str:
    """Join the title and main content blocks, ignoring flags that cover only a short teaser."""
    blocks = [
        block for block in blocks if block.marks & IN_ARTICLE or not block.is_link
    ]
    mask = 0
    for flag in (IN_MAIN, IN_ARTICLE, NAMED_MAIN):
        candidates = [block for block in blocks if block.marks & mask == mask]
        flagged = [block for block in candidates if block.marks & flag]
        is_reliable = flag == IN_MAIN or (
            flag == IN_ARTICLE and any(b.is_title for b in flagged)
        )
        if (
            flagged
            and not mask & IN_ARTICLE
            and (
                is_reliable
                or 3 * _total_text_length(flagged) >= _total_text_length(candidates)
            )
        ):
            mask |= flag
    missing_title = not any(
        block.is_title and block.marks & mask == mask for block in blocks
    )
    selected = (
        b for b in blocks if b.marks & mask == mask or (b.is_title and missing_title)
    )
    return "\n\n".join(block.text for block in selected)


def _total_text_length(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) for block in blocks)
