"""Remove boilerplate lines that appear on more than a given fraction of a site's pages."""

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    btrim,
    call_function,
    col,
    collect_list,
    explode,
    get,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from statecourse.functions.columns import quoted
from statecourse.llm.batches import lengths_to_offsets, with_arrow_columns
from statecourse.llm.corpus import text_or_empty
from statecourse.operators.joins import join_lookup, salted_join
from statecourse.sources.scratch import materialise

# A site uses dozens of templates, so any one menu or footer appears on only 1-2% of its pages.
MAX_RATIO = 0.01
MIN_PAGES = 3

# HTML elements treated as line breaks.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    "|section|table|td|th|title|tr|ul"
)
# Matches the rest of a tag after its name. Quoted attribute values may contain angle brackets.
_ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
# (pattern, replacement) pairs, applied in order: non-rendered content, block tags, then all other tags.
_MARKUP_REPLACEMENTS = (
    (r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))", ""),
    (rf"(?i)</?(?:{_BLOCK_TAGS})(?![^\s/>]){_ATTRIBUTES_PATTERN}", "\n"),
    (rf"<[/!?]?[A-Za-z]{_ATTRIBUTES_PATTERN}", ""),
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_OUTPUT_COLUMNS = ("text", "n_lines", "n_dropped")


def with_host_and_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``host``, parsed from ``url`` (null if absent), and ``text``, the visible lines of ``html``.

    Markup of any length is stripped in Spark. Python only decodes HTML entities, for which Spark has no built-in
    function. Lines are trimmed after decoding because an entity may represent whitespace.
    Null ``html`` yields empty text.
    """

    def unescape_and_trim(texts: pa.Array) -> dict:
        lines = pc.split_pattern(
            pa.array(map(html.unescape, texts.to_pylist()), pa.string()), "\n"
        )
        trimmed = pc.utf8_trim_whitespace(lines.values)
        non_empty = pc.binary_length(trimmed).to_numpy() > 0
        non_empty_lines = pa.ListArray.from_arrays(
            lengths_to_offsets(non_empty)[lines.offsets.to_numpy()],
            trimmed.filter(non_empty),
        )
        return {"text": pc.binary_join(non_empty_lines, "\n")}

    stripped = text_or_empty("html")
    for pattern, replacement in _MARKUP_REPLACEMENTS:
        stripped = regexp_replace(stripped, pattern, replacement)
    pages_with_host = pages.withColumn(
        "host", nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    )
    return with_arrow_columns(
        pages_with_host, stripped, unescape_and_trim, "text string"
    )


def find_boilerplate_lines(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return lines that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` pages.

    The output columns are ``host``, ``line_hash``, ``n_pages`` and ``ratio``. Only hashes are shuffled, after
    map-side aggregation, so neither a very large host nor a very common line causes skew.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    # Append a null sentinel to every page, so that its count gives the host's total page count.
    hashes = array_distinct(
        array_append(transform(_split_lines(), _line_hash), lit(None).cast("bigint"))
    )
    occurrences = pages.filter("host IS NOT NULL").select(
        "host", explode(hashes).alias("line_hash")
    )
    counts = materialise(
        occurrences.groupBy("host", "line_hash")
        .count()
        .filter(col("count") >= min_pages)
    )
    host_totals = counts.filter("line_hash IS NULL").selectExpr(
        "host", "count AS total"
    )
    line_counts = salted_join(
        counts.filter("line_hash IS NOT NULL"), host_totals, ["host"]
    )
    line_ratios = line_counts.selectExpr(
        "host", "line_hash", "count AS n_pages", "count / total AS ratio"
    )
    return line_ratios.filter(col("ratio") > max_ratio)


def drop_boilerplate(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove from each page's ``text`` the lines that ``find_boilerplate_lines`` reports for its ``host``.

    All rows and other columns are preserved. ``text``, ``n_lines`` (before removal) and ``n_dropped`` are appended,
    replacing input columns with those names. Lines are compared after trimming whitespace. Blank lines are kept, as
    are lines whose ratio equals ``max_ratio``. Null text counts as a page and is returned empty, duplicate rows count
    as separate pages, and pages with a null host are not filtered. Empty input yields empty output.

    A host's boilerplate list is bounded by its average lines per page divided by ``max_ratio``, regardless of host
    size. The input is scanned twice, so persist it first if its text is expensive to compute.
    """
    boilerplate_df = find_boilerplate_lines(pages, max_ratio, min_pages)
    hashes_by_host = boilerplate_df.groupBy("host").agg(
        sort_array(collect_list("line_hash")).alias("unwanted")
    )
    passthrough_cols = [
        quoted(name) for name in pages.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    page_lines = pages.select(
        "host", _split_lines().alias("lines"), struct(*passthrough_cols).alias("others")
    )
    content_lines = F.filter(
        "lines", lambda line: ~_is_in_sorted(_line_hash(line), col("unwanted"))
    )
    return (
        join_lookup(page_lines, hashes_by_host, ["host"], "left")
        .withColumn("kept", content_lines)
        .select(
            "others.*",
            array_join("kept", "\n").alias("text"),
            size("lines").cast("bigint").alias("n_lines"),
            (size("lines") - size("kept")).cast("bigint").alias("n_dropped"),
        )
    )


def _split_lines() -> Column:
    return when(text_or_empty() == "", array()).otherwise(split("text", "\n"))


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(" \t\v\f\r"))
    return when(trimmed != "", xxhash64(trimmed))


def _is_in_sorted(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search. A linear scan would be quadratic for a long page that is all boilerplate."""

    def search_step(state: Column, level: Column) -> Column:
        probe_index = state.place + call_function("shiftleft", lit(1), level)
        return when(
            get(sorted_array, probe_index) <= state.value,
            state.withField("place", probe_index),
        ).otherwise(state)

    levels = sequence(log2(size(sorted_array)).cast("int"), lit(0))
    initial_state = struct(value.alias("value"), lit(0).alias("place"))
    return aggregate(
        levels,
        initial_state,
        search_step,
        lambda state: get(sorted_array, state.place) == state.value,
    ).eqNullSafe(True)
