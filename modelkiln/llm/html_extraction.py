"""Extract the main text of web pages by removing content repeated across pages of the same host.

The token streams of a host's distinct pages are concatenated and indexed in a suffix array.
Adjacent suffixes with a long common prefix are occurrences of a repeated substring, which gives
the number of pages sharing each token. Blocks covered by such repeats are boilerplate, and the
unique spans between them are the main text.

Repetition alone misclassifies two cases. Reader comments, rotating ads and everything on a
single-page host are unique, so blocks are also dropped if the markup identifies them as boilerplate
or separates them from the headline and article body. Articles also quote and copy each other, so
repeated text inside the body is kept unless it appears on nearly every page of the host.

A host too large for one task is salted into several *parts*, each with its own suffix array. Each
suffix array interval corresponds to a *window* of tokens. Page counts per window are aggregated
over the entire host and joined back to the parts, so the result does not depend on partitioning.

Each page is parsed once, before being shuffled. Only its compressed tokens and blocks are shuffled,
and each part is stored as one row so that the window-counting passes (*waves*) need not regroup it.
"""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, takewhile

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkiln.frames import prepare_for_skew_join
from modelkiln.functions.packing import (
    compress,
    decompress,
    pack_integers,
    unpack_integers,
)
from modelkiln.llm.documents import text_or_empty
from modelkiln.llm.html_blocks import Block, Container, Page
from modelkiln.llm.staging import (
    MAX_BROADCAST_ROWS,
    broadcast_staged_if_small,
    never_broadcast,
    write_to_staging,
    slices,
)

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
_PAGE_BYTES = 256
_EXTRACTED_SCHEMA = "page_id bigint, url string, text string"
_PART_SCHEMA = "host bigint, part bigint, n_parts bigint"
_PARSED_SCHEMA = f"{_PART_SCHEMA}, page binary"
_PACKED_PART_SCHEMA = f"{_PART_SCHEMA}, prints array<bigint>, pages binary"
_WINDOW_COUNTS_SCHEMA = (
    "host bigint, part bigint, bucket bigint, windows binary, n_pages binary"
)
_EXTERNAL_COUNTS_SCHEMA = "host bigint, part bigint, bucket bigint, elsewhere binary"

# Shuffle pages and windows in multiple passes to limit peak disk usage.
_NUM_PASSES = 2

# Parts stay on disk for the whole job, so they use a higher compression level than single pages.
_PART_COMPRESSION = 4

# Each bucket holds roughly as many windows as this many parts produce in one wave.
_PARTS_PER_BUCKET = 8


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying repeated text as boilerplate.

    A repeat spans at least ``min_tokens`` tags and words, and covers a block if it includes at
    least ``min_coverage`` of the block's words. It belongs to the host's template if it appears on
    at least ``template_share`` of the pages and on at least ``template_pages`` pages. Each suffix
    array covers about ``array_bytes`` of HTML, which bounds task memory without affecting results.
    """

    min_tokens: int = 8
    min_coverage: float = 0.8
    template_share: float = 0.8
    template_pages: int = 5
    array_bytes: int = 2**21


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array by prefix doubling, sorting on the first ``depth`` tokens only.

    The second array holds interval ids: adjacent suffixes sharing that many tokens get the same id.
    A longer repeat is a chain of such intervals, so sorting any deeper would add no coverage.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = (ranks << 32) | np.append(ranks, np.zeros(step, np.int64))[step:]
        suffix_array = np.argsort(keys)
        interval_ids = np.cumsum(np.diff(keys[suffix_array], prepend=0) != 0)
        prefix_length += step
        if prefix_length >= depth:
            return suffix_array, interval_ids
        ranks[suffix_array] = interval_ids


def _get_hash_weights(min_tokens: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(str(i)) | 1 for i in range(min_tokens)], np.uint64
    )


def _hash_windows(tokens: list[str], min_tokens: int) -> np.ndarray:
    """Return a 63-bit hash, stable across tasks, of each window of ``min_tokens`` tokens."""
    if len(tokens) < min_tokens:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    return (np.correlate(hashes, _get_hash_weights(min_tokens)) >> 1).astype(np.int64)


def _get_hash_range(windows: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each window hash to one of ``n_ranges`` equal-width, ascending ranges."""
    return (windows >> 32) * n_ranges >> 31


def count_pages_sharing_windows(
    streams: list[list[str]], min_tokens: int, external_counts: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return, for each token of each stream, the maximum page count of any window covering it.

    Windows are ``min_tokens`` long. ``external_counts`` adds pages outside ``streams``: one count
    for each distinct window in ``streams``, ordered by window hash.
    """
    lengths = [len(stream) for stream in streams]
    encoded = pa.array(chain.from_iterable(streams), pa.string()).dictionary_encode()
    # A unique terminator per page prevents suffixes from matching across page boundaries.
    terminators = len(encoded.dictionary) + np.arange(len(streams))
    tokens = np.insert(encoded.indices.to_numpy(), np.cumsum(lengths), terminators)
    page_indices = np.repeat(np.arange(len(streams)), np.add(lengths, 1))

    suffix_array, interval_ids = build_suffix_array(tokens, min_tokens)
    interval_page_keys = np.sort((interval_ids << 32) | page_indices[suffix_array])
    n_pages = np.bincount(
        interval_page_keys[np.diff(interval_page_keys, prepend=0) != 0] >> 32
    )
    window_counts = np.empty_like(suffix_array)
    window_counts[suffix_array] = n_pages[interval_ids]
    if external_counts is not None:
        windows = np.concatenate(
            [_hash_windows(stream, min_tokens) for stream in streams]
        )
        remaining_tokens = np.concatenate(
            [np.arange(length, -1, -1) for length in lengths]
        )
        _, window_ids = np.unique(windows, return_inverse=True)
        window_counts[remaining_tokens >= min_tokens] += external_counts[window_ids]
    max_counts = window_counts.copy()
    for offset in range(1, min_tokens):
        np.maximum(
            max_counts[offset:], window_counts[:-offset], out=max_counts[offset:]
        )
    return [
        counts[:-1]
        for counts in np.split(max_counts, np.cumsum(np.add(lengths, 1))[:-1])
    ]


def _serialize_layout(page: Page) -> list[list]:
    """Serialize non-boilerplate blocks and their containers to plain values, omitting the text."""
    container_ids = {None: None}
    containers = []
    blocks = []
    for (
        _,
        start,
        end,
        tag,
        container,
        in_article,
        in_boilerplate,
        mostly_links,
    ) in page.blocks:
        if in_boilerplate:
            continue
        unseen = takewhile(
            lambda ancestor: ancestor not in container_ids, container.outwards()
        )
        for ancestor in reversed(list(unseen)):
            container_ids[ancestor] = len(containers)
            containers.append(
                (
                    ancestor.name,
                    container_ids[ancestor.parent],
                    ancestor.start,
                    ancestor.end,
                )
            )
        blocks.append(
            (
                start,
                end,
                tag,
                container_ids[container],
                in_article,
                in_boilerplate,
                mostly_links,
            )
        )
    return [containers, blocks]


def _deserialize_layout(tokens: list[str], layout: list[list]) -> list[Block]:
    """Rebuild blocks from the output of ``_serialize_layout``."""
    containers = {None: None}
    for container_id, (name, parent_id, start, end) in enumerate(layout[0]):
        containers[container_id] = Container(name, containers[parent_id], start, end)
    return [
        Block(
            " ".join(tokens[start:end]),
            start,
            end,
            tag,
            containers[container_id],
            *flags,
        )
        for start, end, tag, container_id, *flags in layout[1]
    ]


def _parse_pages(
    rule: BoilerplateConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each page and serialize its id, URL, token stream and layout as compressed JSON."""

    def parse_page(page_id: int | None, url: str | None, html: str) -> bytes:
        page = Page(html)
        record = [page_id, url, " ".join(page.tokens), _serialize_layout(page)]
        return compress(
            json.dumps(record, ensure_ascii=False, separators=(",", ":")).encode()
        )

    for batch in slices(batches, "html", rule.array_bytes):
        pages = [
            parse_page(**row)
            for row in batch.select(["page_id", "url", "html"]).to_pylist()
        ]
        yield batch.select(["host", "part", "n_parts"]).append_column(
            "page", pa.array(pages)
        )


def _fingerprint(stream: str) -> int:
    return xxhash.xxh3_64_intdigest(stream) >> 1


def _pack_part(rows: pa.Table) -> pa.Table:
    """Pack a part's pages into one row, where their shared template compresses efficiently."""
    pages_json = b"[%b]" % b",".join(map(decompress, rows["page"].to_pylist()))
    fingerprints = sorted(
        {_fingerprint(stream) for _, _, stream, _ in json.loads(pages_json)}
    )
    part = (
        rows.drop_columns("page").slice(0, 1).append_column("prints", [[fingerprints]])
    )
    return part.append_column("pages", [[compress(pages_json, _PART_COMPRESSION)]])


def _unpack_part(packed: pa.Scalar) -> tuple[list[list], dict[str, list[str]]]:
    """Return the page records (id, URL, stream, layout) and the tokens of each distinct stream."""
    pages = json.loads(decompress(packed.as_py()))
    streams = dict.fromkeys(stream for _, _, stream, _ in pages)
    return pages, {stream: stream.split(" ") for stream in streams}


def _select_article_blocks(blocks: list[Block], body: Container) -> list[Block]:
    """Select blocks in the innermost article (or else container) with the headline and ``body``."""
    headline_starts = [
        block.start for block in blocks if block.tag == "h1" and block.start < body.end
    ]
    if not headline_starts:
        return blocks
    ancestors = [
        ancestor for ancestor in body.outwards() if ancestor.start <= headline_starts[0]
    ]
    article_root = next(
        (ancestor for ancestor in ancestors if ancestor.name == "article"), ancestors[0]
    )
    return [
        block
        for block in blocks
        if article_root.start <= block.start < article_root.end
    ]


def _select_content_blocks(
    blocks: list[Block], unique_starts: set[int], template_starts: set[int]
) -> list[Block]:
    """Select a page's non-boilerplate blocks. Both sets identify blocks by start offset."""
    article_blocks = [block for block in blocks if block.in_article]
    candidates = article_blocks or [block for block in blocks if not block.mostly_links]
    non_template_blocks = [
        block for block in candidates if block.start not in template_starts
    ]
    text_lengths = Counter()
    for block in non_template_blocks:
        text_lengths[block.container] += len(block.text)
    # If most of an article appears on nearly every page, it is duplicated content, not a template.
    if not non_template_blocks or 2 * text_lengths.total() < sum(
        len(block.text) for block in article_blocks
    ):
        return article_blocks
    ((body, _),) = text_lengths.most_common(1)
    content_containers = {
        body,
        *(
            block.container
            for block in non_template_blocks
            if block.start in unique_starts
        ),
    }
    content_blocks = [
        block
        for block in non_template_blocks
        if block.container in content_containers or block.tag == "h1"
    ]
    return _select_article_blocks(content_blocks, body)


def _extract_part_texts(
    rule: BoilerplateConfig, part: pa.Table, host_counts: pa.Table
) -> pa.Table:
    """Extract the main text of each page in one part, using the host-wide window counts."""
    pages, tokens_by_stream = _unpack_part(part["pages"][0])
    external_counts = None
    n_distinct = len(tokens_by_stream)
    if host_counts.num_rows:
        sorted_counts = host_counts.sort_by(
            [("wave", "ascending"), ("bucket", "ascending")]
        )
        external_counts = _unpack_counts(sorted_counts["elsewhere"])
        n_distinct = host_counts["n_distinct"][0].as_py()
    streams = list(tokens_by_stream.values())
    counts_by_stream = dict(
        zip(
            tokens_by_stream,
            count_pages_sharing_windows(streams, rule.min_tokens, external_counts),
        )
    )

    texts = []
    for _, _, stream, layout in pages:
        blocks = _deserialize_layout(tokens_by_stream[stream], layout)
        unique_starts, template_starts = set(), set()
        for block in blocks:
            max_uncovered = int((block.end - block.start) * (1 - rule.min_coverage))
            n_pages = int(
                np.sort(counts_by_stream[stream][block.start : block.end])[
                    max_uncovered
                ]
            )
            if n_pages == 1:
                unique_starts.add(block.start)
            elif (
                n_pages >= rule.template_pages
                and n_pages / n_distinct >= rule.template_share
            ):
                template_starts.add(block.start)
        content_blocks = _select_content_blocks(blocks, unique_starts, template_starts)
        texts.append("\n\n".join(block.text for block in content_blocks))
    ids, urls, *_ = zip(*pages)
    columns = [
        pa.array(ids, pa.int64()),
        pa.array(urls, pa.string()),
        pa.array(texts, pa.string()),
    ]
    return pa.table(columns, ["page_id", "url", "text"])


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([unpack_integers(blob, "<u4") for blob in packed.to_pylist()])


def _count_windows(
    rule: BoilerplateConfig, wave: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each part's distinct windows for one ``wave``, by bucket, with two page counts each.

    The first counts all distinct pages; the second excludes ``copies``, which another part counts.
    Window hashes are sorted and delta-encoded to save space.
    """

    def get_wave_windows(tokens: list[str]) -> np.ndarray:
        windows = _hash_windows(tokens, rule.min_tokens)
        windows = np.sort(windows[_get_hash_range(windows, _NUM_PASSES) == wave])
        return np.append(windows[:1], windows[1:][windows[1:] != windows[:-1]])

    for part in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        _, tokens_by_stream = _unpack_part(part["pages"][0])
        windows_by_page = {
            _fingerprint(stream): get_wave_windows(tokens)
            for stream, tokens in tokens_by_stream.items()
        }
        windows, local_counts = np.unique(
            np.concatenate(list(windows_by_page.values())), return_counts=True
        )
        n_pages = np.column_stack([local_counts, local_counts])
        for duplicate in part["copies"][0].as_py() or ():
            n_pages[np.searchsorted(windows, windows_by_page[duplicate]), 1] -= 1
        n_buckets = _NUM_PASSES * math.ceil(
            part["n_parts"][0].as_py() / _PARTS_PER_BUCKET
        )
        buckets, starts = np.unique(
            _get_hash_range(windows, n_buckets), return_index=True
        )
        spans = list(map(slice, starts, [*starts[1:], None]))
        packed_deltas = [
            pack_integers(np.diff(windows[span], prepend=0), "<i8") for span in spans
        ]
        packed_counts = [pack_integers(n_pages[span], "<u4") for span in spans]
        count_columns = {
            "bucket": buckets,
            "windows": pa.array(packed_deltas, pa.binary()),
            "n_pages": pa.array(packed_counts, pa.binary()),
        }
        key_columns = {
            name: pa.repeat(part[name][0], len(buckets)) for name in ("host", "part")
        }
        yield pa.record_batch(key_columns | count_columns)


def _sum_external_counts(tallies: pa.Table) -> pa.Table:
    """For each window of each part, count the host's pages outside that part that contain it."""
    windows = [
        unpack_integers(blob, "<i8").cumsum() for blob in tallies["windows"].to_pylist()
    ]
    local_counts, deduplicated_counts = (
        _unpack_counts(tallies["n_pages"]).reshape(-1, 2).T
    )
    _, window_ids = np.unique(np.concatenate(windows), return_inverse=True)
    external_counts = (
        np.bincount(window_ids, deduplicated_counts)[window_ids] - local_counts
    )
    counts_by_part = np.split(
        external_counts, np.cumsum([len(hashes) for hashes in windows])[:-1]
    )
    packed = pa.array(
        [pack_integers(counts, "<u4") for counts in counts_by_part], pa.binary()
    )
    return tallies.select(["host", "part", "bucket"]).append_column("elsewhere", packed)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def _count_across_parts(parts: DataFrame, rule: BoilerplateConfig) -> DataFrame:
    """Compute host-wide page counts for each part of a salted host.

    ``elsewhere`` holds each window's page count outside the part, and ``n_distinct`` is the host's
    distinct page count. The number of buckets scales with the number of parts, and even the hottest
    window has only one entry per part.
    """
    fingerprints = parts.select("host", "part", F.explode("prints").alias("page"))
    first_parts = fingerprints.groupBy("host", "page").agg(
        F.min("part").alias("first_part")
    )
    duplicates = write_to_staging(
        fingerprints.join(prepare_for_skew_join(first_parts), ["host", "page"]).filter(
            "part > first_part"
        )
    )
    host_page_counts = write_to_staging(
        first_parts.groupBy("host").agg(F.count("*").alias("n_distinct"))
    )
    duplicates_by_part = duplicates.groupBy("host", "part").agg(
        F.collect_list("page").alias("copies")
    )
    duplicates_by_part = (
        F.broadcast if duplicates.count() <= MAX_BROADCAST_ROWS else never_broadcast
    )(duplicates_by_part)
    parts = parts.drop("prints").join(duplicates_by_part, ["host", "part"], "left")

    def count_wave(wave: int) -> DataFrame:
        buckets = parts.mapInArrow(
            partial(_count_windows, rule, wave), _WINDOW_COUNTS_SCHEMA
        ).groupBy("host", "bucket")
        return write_to_staging(
            buckets.applyInArrow(
                _sum_external_counts, _EXTERNAL_COUNTS_SCHEMA
            ).withColumn("wave", F.lit(wave))
        )

    external_counts = _union_all(map(count_wave, range(_NUM_PASSES)))
    return external_counts.join(broadcast_staged_if_small(host_page_counts), "host")


def extract_main_text(
    pages: DataFrame, rule: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in page order with a blank line. Null, empty or boilerplate-only HTML yields
    an empty string. A page whose URL is null or has no host is not compared with other pages.
    Duplicate pages are counted once, but every input row produces an output row. Other columns are
    ignored, and an empty input produces an empty result.
    """
    hostname = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        text_or_empty("html"),
    ).withColumn("host", F.xxhash64(F.coalesce(hostname, "html")))
    n_parts = F.ceil(F.sum(F.octet_length("html") + _PAGE_BYTES) / rule.array_bytes)
    host_sizes = pages.groupBy("host").agg(
        n_parts.alias("n_parts"), F.count("*").alias("n_host_pages")
    )
    large_hosts = broadcast_staged_if_small(
        write_to_staging(host_sizes.filter("n_parts > 1"))
    )
    pages = pages.join(large_hosts.select("host", "n_parts"), "host", "left").fillna(
        {"n_parts": 1}
    )
    salt = F.pmod(F.xxhash64("page_id", "url", "html"), F.col("n_parts"))
    pages = pages.withColumn("part", salt)
    part_wave = F.pmod(F.xxhash64("host", "part"), F.lit(_NUM_PASSES))

    def stage_parts(wave: int) -> DataFrame:
        parsed_pages = pages.filter(part_wave == wave).mapInArrow(
            partial(_parse_pages, rule), _PARSED_SCHEMA
        )
        return write_to_staging(
            parsed_pages.groupBy("host", "part").applyInArrow(
                _pack_part, _PACKED_PART_SCHEMA
            )
        )

    parts_by_wave = [stage_parts(wave) for wave in range(_NUM_PASSES)]
    host_counts = _count_across_parts(
        _union_all(parts_by_wave).filter("n_parts > 1"), rule
    )

    def extract_texts(wave: int) -> DataFrame:
        grouped_counts = host_counts.filter(part_wave == wave).groupBy("host", "part")
        cogrouped = parts_by_wave[wave].groupBy("host", "part").cogroup(grouped_counts)
        texts = cogrouped.applyInArrow(
            lambda rows, counts: _extract_part_texts(rule, rows, counts),
            _EXTRACTED_SCHEMA,
        )
        return write_to_staging(texts) if wave < _NUM_PASSES - 1 else texts

    return _union_all(map(extract_texts, range(_NUM_PASSES)))
