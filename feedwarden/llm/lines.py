"""Line-level deduplication: remove lines and runs of lines seen in an earlier document or earlier in the same one.

Lines are hashed and the hashes are winnowed: the minimum hash of each window is a fingerprint, so two copies of a run
at least one window long are guaranteed to share a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
Each position with a shared fingerprint is then expanded to every window that contains it. Grouping by window content
replaces pairwise comparison, so even a line shared by a third of all documents causes no pair explosion. Overlapping
matches are merged into runs of any length. Duplicates shorter than a window are found by counting each line's hash
across the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.arrays import bind_once, struct_of
from feedwarden.llm.frames import (
    DOCUMENT_KEY,
    join_without_broadcast,
    merge_spans,
    pack_rows,
    unpack_rows,
)
from feedwarden.llm.words import WHITE_SPACE
from feedwarden.workspace import materialise, working_tables


def remove_repeated_lines(
    docs: DataFrame, min_run_lines: int = 3, line_chars: int = 100, line_copies: int = 2
) -> DataFrame:
    """Remove duplicate lines and runs of lines, keeping the first occurrence in the corpus.

    Occurrences are ordered by `doc_id`, then by line number. Text is split on line feeds, and lines are compared after
    trimming ASCII whitespace. Blank lines neither count towards a run nor break it.

    A duplicate run of at least `min_run_lines` is removed in full, including the blank lines inside it; other blank
    lines are kept. Within a run, a line counts as `ceil(length / line_chars)` lines. Outside such runs, later copies of
    a line are removed if it occurs at least `line_copies` times across all rows. The default removes every duplicate
    line; a higher value preserves headings shared by only a few documents.

    Returns every row with the cleaned `text`, the original `n_lines`, `n_removed`, and the `removed` line spans as
    zero-based, half-open `[start, stop)` ranges. These overwrite columns of the same name; other columns are preserved.

    Null text has zero lines and stays null; empty text has one line. There is no length limit. Null ids sort last, and
    ties on id are broken by a hash of the text. Rows with the same id and text are treated as one document and get the
    same result. Empty input produces empty output.
    """
    packed = pack_rows(docs)
    lines = F.split("row.text", "\n")
    with working_tables(docs.sparkSession, "lines") as checkpoint:
        hashed = checkpoint(
            packed.select(
                *DOCUMENT_KEY,
                _hash_lines(lines, min_run_lines, line_chars).alias("lines"),
            )
        )
        windows = checkpoint(_find_candidate_windows(hashed, min_run_lines))
        duplicates = _find_duplicate_spans(windows, 2).unionByName(
            _find_duplicate_spans(_single_line_spans(hashed), line_copies)
        )
        removed_spans = materialise(_merge_removed_spans(duplicates), "repeated-lines")

    joined = join_without_broadcast(packed, removed_spans, DOCUMENT_KEY, "left")
    removed = F.coalesce("removed", F.array())
    cleaned_text = bind_once(
        lines,
        lambda all_lines: F.array_join(
            _exclude_spans(all_lines, F.col("removed")), "\n"
        ),
    )
    return unpack_rows(
        joined,
        text=F.when(F.isnull("removed"), F.col("row.text")).otherwise(cleaned_text),
        n_lines=F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint"),
        n_removed=F.aggregate(
            removed,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.stop - span.start,
        ),
        removed=removed,
    )


def drop_repeated_lines(
    docs: DataFrame, min_run_lines: int = 3, line_chars: int = 100, line_copies: int = 2
) -> DataFrame:
    """Apply `remove_repeated_lines`, keeping only the input columns and dropping documents that it leaves blank."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("input"))
    cleaned = remove_repeated_lines(packed, min_run_lines, line_chars, line_copies)
    is_emptied = (F.col("n_removed") > 0) & (_trim_whitespace(F.col("text")) == "")
    return (
        cleaned.filter(~is_emptied)
        .select(F.col("input").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE.decode()))


def _hash_lines(lines: Column, min_run_lines: int, line_chars: int) -> Column:
    """Return the `hash` and `line` number of each non-blank line, with extra hashes for lines that count as several."""

    def hash_line(line: Column, line_number: Column) -> Column:
        parts = F.sequence(
            F.lit(1), F.least(F.ceil(F.length(line) / line_chars), F.lit(min_run_lines))
        )
        hashes = F.transform(
            parts,
            lambda part: struct_of(
                {"hash": F.xxhash64(line, part), "line": line_number}
            ),
        )
        return F.when(line != "", hashes).otherwise(F.array())

    return F.flatten(F.transform(F.transform(lines, _trim_whitespace), hash_line))


def _find_candidate_windows(hashed: DataFrame, window_size: int) -> DataFrame:
    """Return the `content` hash and line span of each window around a fingerprint that occurs more than once."""

    def winnow(hashes: Column) -> Column:
        def window_argmin(start: Column) -> Column:
            window = F.slice(hashes, start, window_size)
            return (start + F.array_position(window, F.array_min(window)) - 1).cast(
                "int"
            )

        return F.array_distinct(
            F.transform(
                F.sequence(F.lit(1), F.size(hashes) - window_size + 1), window_argmin
            )
        )

    def with_context(index: Column) -> Column:
        start = F.greatest(index - window_size + 1, F.lit(1))
        context = F.slice("lines", start, index + window_size - start)
        return struct_of(
            {
                "fingerprint": F.element_at("lines", index)["hash"],
                "hashes": context.hash,
                "at": context.line,
            }
        )

    fingerprints = F.transform(bind_once(F.col("lines.hash"), winnow), with_context)
    positions = hashed.filter(F.size("lines") >= window_size).select(
        *DOCUMENT_KEY, F.inline(fingerprints)
    )
    shared_fingerprints = positions.groupBy("fingerprint").count().filter("count > 1")
    window_starts = F.sequence(F.lit(1), F.size("hashes") - window_size + 1)
    windows = join_without_broadcast(
        positions, shared_fingerprints, ["fingerprint"], "left_semi"
    ).withColumn("first", F.explode(window_starts))
    return windows.select(
        *DOCUMENT_KEY,
        F.xxhash64(F.slice("hashes", F.col("first"), window_size)).alias("content"),
        F.element_at("at", F.col("first")).alias("start"),
        (F.element_at("at", F.col("first") + window_size - 1) + 1).alias("stop"),
    )


def _single_line_spans(hashed: DataFrame) -> DataFrame:
    """Return one span per non-blank line, with the line's first hash as `content`."""
    first_hashes = F.filter(
        "lines", lambda part, i: ~part.line.eqNullSafe(F.get("lines", i - 1).line)
    )
    exploded = hashed.select(
        *DOCUMENT_KEY, F.inline(first_hashes).alias("content", "start")
    )
    return exploded.withColumn("stop", F.col("start") + 1)


def _find_duplicate_spans(spans: DataFrame, min_copies: int) -> DataFrame:
    """Return all but the first span for each `content` that occurs at least `min_copies` times."""
    position = F.struct(*DOCUMENT_KEY, "start")
    content_stats = spans.groupBy("content").agg(
        F.min(position).alias("earliest"), F.count("*").alias("places")
    )
    repeated = join_without_broadcast(
        spans, content_stats.filter(F.col("places") >= min_copies), ["content"]
    )
    return repeated.filter(position > F.col("earliest")).select(
        *DOCUMENT_KEY, "start", "stop"
    )


def _merge_removed_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans into contiguous line ranges, as `removed`. Input spans may be nested."""
    covered_lines = spans.select(
        *DOCUMENT_KEY, F.explode(F.sequence("start", F.col("stop") - 1)).alias("line")
    )
    span = struct_of({"start": F.col("line"), "stop": F.col("line") + 1})
    return covered_lines.groupBy(*DOCUMENT_KEY).agg(
        merge_spans(F.collect_set(span)).alias("removed")
    )


def _exclude_spans(items: Column, spans: Column) -> Column:
    """Return the array elements outside all of the given spans, which must be sorted."""
    starts = F.array_prepend(spans.stop, 0)
    stops = F.array_append(spans.start, F.size(items))
    return F.flatten(
        F.zip_with(
            starts, stops, lambda start, stop: F.slice(items, start + 1, stop - start)
        )
    )
