"""Removal of repeated runs of lines, found with a suffix array over the whole corpus.

1. Every line gets an id, the digest of its trimmed text. A line that occurs once cannot be part of
   a repeat, so it only ends the *stretch* of repeated lines before it. Of equal stretches, only the
   first needs sorting; the others are copies as a whole.
2. The suffixes of those stretches are sorted by prefix doubling: the ranks of short prefixes are
   put side by side and ranked again, until they span the longest stretch.
3. Suffixes that open with the same long enough run form an interval of the suffix array. The
   longest common prefix of the interval's two ends is the maximal run that all of them share.
4. A shorter run may repeat by chance, so it is boilerplate only if many documents hold it. Such
   runs need no sorting: their documents are counted over the whole corpus.
5. The first occurrence of each run stays, and the later ones are deleted.

Only built-in functions are used. Windows never reach beyond one document, equal keys are combined
before they are ranked, and joins on frequent lines can be split by adaptive execution.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkiln.frames import prepare_for_skew_join
from modelkiln.functions.columns import let
from modelkiln.llm.documents import DOC_KEY_COLUMNS, digest, key_to_doc_id, with_doc_key
from modelkiln.llm.staging import never_broadcast, write_to_staging

MIN_LINES = 3
MIN_CHARS = 100

# A pass doubles the prefix twice, which halves the number of shuffles.
_RANKS_PER_PASS = 4

# Blank lines belong to the line before them.
_LINE_BREAK_PATTERN = r"\n(?=[^\S\n]*+\S)"
_WHITE_SPACE = " \t\n\v\f\r"

_LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "line"]


@dataclass(frozen=True)
class FrequentRunConfig:
    """When a short run is boilerplate: the shorter it is, the more documents must hold it.

    It is in at least ``min_docs`` documents, and one copy from each makes ``total_chars`` in all.
    Below ``min_chars`` it is a word or a bracket, which any large corpus repeats by chance.
    """

    min_docs: int = 5
    total_chars: int = 200
    min_chars: int = 8


@dataclass(frozen=True)
class _RankLevel:
    """For every suffix its ``parts``: the ranks of its first few pieces of ``span`` lines."""

    span: int
    suffixes: DataFrame


def _lead_in_segment(column: str, lines: int) -> Column:
    """A column's value some lines further on, or null beyond the end of the stretch."""
    in_document = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("line")
    return F.when(F.col("length") > lines, F.lead(column, lines).over(in_document))


def _parts(span: int) -> Column:
    ranks = [_lead_in_segment("rank", piece * span) for piece in range(_RANKS_PER_PASS)]
    return F.array_compact(F.array(*ranks)).alias("parts")


def _hash_prefixes(min_lines: int, min_chars: int) -> Column:
    """A digest of each start of a suffix, of up to ``min_lines``, that is long enough to delete."""
    openings, ids, n_chars = [], [], F.lit(0)
    for line in range(min_lines):
        ids.append(_lead_in_segment("rank", line))
        n_chars += _lead_in_segment("n_chars", line)
        long_enough = (n_chars >= min_chars) | (line + 1 == min_lines)
        openings.append(F.when(long_enough, digest(F.concat(*ids))))
    return F.array_compact(F.array(*openings)).alias("openings")


def _find_candidate_segments(
    docs: DataFrame, long_enough: Column, widespread: FrequentRunConfig
) -> DataFrame:
    """The place, ``length``, ``n_chars``, ``lines`` and ``content`` digest of the stretches.

    They are those that are long enough or have a line ``frequent`` enough to be widespread.
    """
    lines = write_to_staging(
        with_doc_key(docs)
        .select(
            *DOC_KEY_COLUMNS,
            F.posexplode(F.split("text", _LINE_BREAK_PATTERN)).alias("line", "text"),
        )
        .withColumn("text", F.btrim("text", F.lit(_WHITE_SPACE)))
        .select(
            *_LINE_KEY_COLUMNS,
            digest("text").alias("rank"),
            F.length("text").alias("n_chars"),
        )
    ).filter("n_chars > 0")
    frequent = (F.col("count") >= widespread.min_docs).alias("frequent")
    repeated = (
        lines.groupBy("rank").count().filter("count > 1").select("rank", frequent)
    )
    entry = F.struct("line", "rank", "n_chars", "frequent")
    stretch = F.col("line") - F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("line")
    )
    return write_to_staging(
        lines.join(never_broadcast(prepare_for_skew_join(repeated)), "rank")
        .dropDuplicates(_LINE_KEY_COLUMNS)
        .withColumn("stretch", stretch)
        .groupBy(*DOC_KEY_COLUMNS, "stretch")
        .agg(
            F.min("line").alias("line"),
            F.count("*").cast("int").alias("length"),
            F.sum("n_chars").alias("n_chars"),
            F.bool_or("frequent").alias("frequent"),
            F.sort_array(F.collect_list(entry)).alias("lines"),
        )
        .filter(long_enough | F.col("frequent"))
        .select(*_LINE_KEY_COLUMNS, "length", "n_chars", "frequent", "lines")
        .withColumn(
            "content", digest(F.array_join(F.transform("lines.rank", F.hex), ""))
        )
    )


def _build_suffixes(stretches: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """A row for each line of the stretches, with the ``length`` of the suffix from there."""
    end = (F.col("line") + F.col("length")).alias("end")
    return write_to_staging(
        stretches.select(*DOC_KEY_COLUMNS, end, F.inline("lines"))
        .withColumn("length", F.col("end") - F.col("line"))
        .select(
            *_LINE_KEY_COLUMNS,
            "length",
            _parts(1),
            _hash_prefixes(min_lines, min_chars),
        )
    )


def _rank_suffixes(suffixes: DataFrame) -> DataFrame:
    """Give each suffix a ``rank`` that sorts like its parts; ranks need not be consecutive."""
    in_order = suffixes.select("parts").distinct().orderBy("parts")
    ranks = in_order.withColumn("rank", F.monotonically_increasing_id())
    return suffixes.join(never_broadcast(ranks), "parts").select(
        *_LINE_KEY_COLUMNS, "length", "rank"
    )


def _sort_suffixes(suffixes: DataFrame) -> tuple[DataFrame, list[_RankLevel]]:
    """The suffix array, as a rank that only equal suffixes share, and the levels that led to it."""
    longest = suffixes.agg(F.max("length")).first()[0] or 0
    levels = [_RankLevel(1, suffixes)]
    while (span := levels[-1].span * _RANKS_PER_PASS) < longest:
        doubled = _rank_suffixes(levels[-1].suffixes).select(
            *_LINE_KEY_COLUMNS, "length", _parts(span)
        )
        levels.append(_RankLevel(span, write_to_staging(doubled)))
    return _rank_suffixes(levels[-1].suffixes), levels


def _with_common_prefix(pairs: DataFrame, levels: list[_RankLevel]) -> DataFrame:
    """Add ``n_lines``, the longest common prefix of the suffixes ``low`` and ``high``.

    From the longest span down, it steps over the pieces whose ranks agree.
    """
    differs = F.zip_with(
        "low_parts", "high_parts", lambda low, high: ~low.eqNullSafe(high)
    )
    n_equal = F.zeroifnull(
        F.array_position(F.array_append(differs, True), True) - 1
    ).cast("int")
    pairs = pairs.withColumn("n_lines", F.lit(0))
    for level in reversed(levels):
        for end in ("low", "high"):
            parts = level.suffixes.select(
                *_LINE_KEY_COLUMNS, F.col("parts").alias(f"{end}_parts")
            )
            reached = {name: F.col(f"{end}.{name}") for name in _LINE_KEY_COLUMNS}
            reached["line"] += F.col("n_lines")
            pairs = pairs.withColumns(reached).join(
                never_broadcast(parts), _LINE_KEY_COLUMNS, "left"
            )
        n_lines = F.least(
            F.col("n_lines") + n_equal * level.span, "low.length", "high.length"
        )
        pairs = pairs.withColumn("n_lines", n_lines).drop(
            *_LINE_KEY_COLUMNS, "low_parts", "high_parts"
        )
    return pairs


def _find_interval_duplicates(suffixes: DataFrame) -> DataFrame:
    """Each interval's common prefix at every one of its suffixes but the ``earlier`` one."""
    suffix_array, levels = _sort_suffixes(suffixes)
    openings = suffixes.select(
        *_LINE_KEY_COLUMNS, F.explode("openings").alias("opening")
    )
    entry = F.struct("rank", *_LINE_KEY_COLUMNS, "length")
    place = F.struct(*_LINE_KEY_COLUMNS)
    intervals = write_to_staging(
        openings.join(never_broadcast(suffix_array), _LINE_KEY_COLUMNS)
        .groupBy("opening")
        .agg(
            F.min(entry).alias("low"),
            F.max(entry).alias("high"),
            F.min(place).alias("earlier"),
        )
        .filter("low != high")
    )
    uniform = intervals.filter("low.rank = high.rank").select(
        "opening", "earlier", "low.length"
    )
    branching = _with_common_prefix(intervals.filter("low.rank != high.rank"), levels)
    runs = uniform.union(branching.select("opening", "earlier", "n_lines"))
    return openings.join(never_broadcast(runs), "opening").filter(
        place != F.col("earlier")
    )


def _find_frequent_run_duplicates(
    stretches: DataFrame,
    min_lines: int,
    long_enough: Column,
    widespread: FrequentRunConfig,
) -> DataFrame:
    """The short runs that many documents hold, at every place but the ``earlier`` one."""
    piece = F.col("piece")
    place = F.struct(*_LINE_KEY_COLUMNS)
    pieces = F.transform("lines", lambda _, at: F.slice("lines", at + 1, min_lines))
    n_chars = F.aggregate(piece["n_chars"], F.lit(0), lambda total, own: total + own)
    run = digest(F.array_join(F.transform(piece["rank"], F.hex), ""))
    runs = (
        stretches.filter("frequent")
        .select(*DOC_KEY_COLUMNS, F.explode(pieces).alias("piece"))
        .filter(piece[0]["frequent"])
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.size(piece))))
        .withColumn("piece", F.slice(piece, 1, F.col("length")))
        .withColumn("n_chars", n_chars)
        .filter(~long_enough & (F.col("n_chars") >= widespread.min_chars))
        .filter(F.forall(piece, lambda line: line["frequent"]))
        .select(
            *DOC_KEY_COLUMNS,
            piece[0]["line"].alias("line"),
            "length",
            "n_chars",
            run.alias("run"),
        )
    )
    firsts = write_to_staging(
        runs.groupBy("run", "n_chars", *DOC_KEY_COLUMNS)
        .agg(F.min("line").alias("line"))
        .groupBy("run", "n_chars")
        .agg(F.count("*").alias("n_docs"), F.min(place).alias("earlier"))
        .filter(F.col("n_docs") >= widespread.min_docs)
        .filter(F.col("n_docs") * F.col("n_chars") >= widespread.total_chars)
        .select("run", "earlier")
    )
    return runs.join(never_broadcast(firsts), "run").filter(place != F.col("earlier"))


def _find_runs_to_remove(
    docs: DataFrame, min_lines: int, min_chars: int, widespread: FrequentRunConfig
) -> DataFrame:
    """The runs to delete, none inside another, each with the place of an ``earlier`` occurrence."""
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    long_enough = (F.col("length") >= min_lines) | (F.col("n_chars") >= min_chars)
    repeated = _find_candidate_segments(docs, long_enough, widespread)
    short = _find_frequent_run_duplicates(repeated, min_lines, long_enough, widespread)
    stretches = repeated.filter(long_enough)
    place = F.struct(*_LINE_KEY_COLUMNS)
    originals = write_to_staging(
        stretches.groupBy("content").agg(
            F.min(F.struct(*_LINE_KEY_COLUMNS, "length", "lines")).alias("first")
        )
    )
    firsts = originals.select("content", "first.*").select(
        "content", place.alias("earlier")
    )
    whole = stretches.join(never_broadcast(firsts), "content").filter(
        place != F.col("earlier")
    )
    partial = _find_interval_duplicates(
        _build_suffixes(originals.select("first.*"), min_lines, min_chars)
    )

    columns = [
        *_LINE_KEY_COLUMNS,
        (F.col("line") + F.col("length")).alias("end"),
        "earlier",
    ]
    in_order = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
        "line", F.desc("end"), "earlier"
    )
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        whole.select(columns)
        .union(partial.select(columns))
        .union(short.select(columns))
    )
    return write_to_staging(
        runs.withColumn("covered", F.zeroifnull(covered)).filter("end > covered")
    )


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    widespread: FrequentRunConfig = FrequentRunConfig(),
) -> DataFrame:
    """The maximal runs that ``drop_repeated_runs`` deletes, and where each occurred before.

    The columns are ``doc_id``, ``line``, ``n_lines``, ``earlier_doc_id`` and ``earlier_line``.
    Lines are numbered from 0; blank ones count as part of the line before them.
    """
    return _find_runs_to_remove(docs, min_lines, min_chars, widespread).select(
        key_to_doc_id(F.col("doc")).alias("doc_id"),
        "line",
        (F.col("end") - F.col("line")).alias("n_lines"),
        key_to_doc_id(F.col("earlier.doc")).alias("earlier_doc_id"),
        F.col("earlier.line").alias("earlier_line"),
    )


def _remove_runs_from_text(text: Column, runs: Column) -> Column:
    """The text without the runs, which are sorted and may overlap."""

    def between_runs(lines: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(runs["end"], 0),
            F.array_append(runs["line"], F.size(lines)),
            lambda start, end: F.when(start < end, F.sequence(start, end - 1)),
        )
        kept = F.transform(F.flatten(F.array_compact(gaps)), lambda line: lines[line])
        return F.array_join(kept, "\n")

    return let(F.split(text, _LINE_BREAK_PATTERN), between_runs)


def drop_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    widespread: FrequentRunConfig = FrequentRunConfig(),
) -> DataFrame:
    """Every row, with the later copies of repeated runs of lines cut from its ``text``.

    A line goes if it lies in a run of at least ``min_lines`` lines or ``min_chars`` characters that
    also starts earlier: in a document with a smaller ``doc_id``, or further up in the same one.
    So do the later copies of a shorter run that is ``widespread``, such as a one-line notice.
    Lines are compared without the white space around them, and blank lines go with the line before
    them. The first occurrence of a line always stays.

    Null and empty texts stay as they are, and a text that is repeated whole becomes empty. Null ids
    come last, and equal ids are ordered by a hash of their texts. Rows with the same id and text
    are one document and get the same result. All other columns are passed on unchanged.
    """
    runs = (
        _find_runs_to_remove(docs, min_lines, min_chars, widespread)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("line", "end"))).alias("runs"))
    )
    text = F.col("row.text").cast("string")
    cut = F.when(F.col("runs").isNull(), text).otherwise(
        _remove_runs_from_text(text, F.col("runs"))
    )
    rows = with_doc_key(docs).join(
        never_broadcast(prepare_for_skew_join(runs)), DOC_KEY_COLUMNS, "left"
    )
    return rows.select(F.col("row").withField("text", cut).alias("row")).select("row.*")
