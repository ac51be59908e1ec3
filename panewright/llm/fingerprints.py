"""Bounded-size fingerprints for finding the paragraphs that differ between two versions of a document.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of the text's paragraph digests.
Each digest is added to one cell in each of three rows. A cell holds a count, the XOR of its digests and the XOR of
their checksums. Subtracting two tables cancels all shared paragraphs. A *pure* cell contains a single digest, which
can be read directly, and *peeling* that digest from its other cells exposes more pure cells. If peeling stalls, the
difference was too large for the table, and the comparison is retried with a wider one.

Everything here is a built-in per-row column expression, with no shuffles or Python UDFs. A table is represented as
a sorted array of its non-empty cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    nvl,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panewright.functions.columns import ColumnOrName, as_column
from panewright.llm.expressions import let, trim_whitespace
from panewright.llm.records import column, unique_column_name, expand_struct

DEFAULT_WIDTH = 16

_NUM_HASHES = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_WIDTH = 2**29
# Peeling takes only a few rounds unless the table is nearly full. Exceeding this limit counts as a decoding failure.
_PEEL_ROUNDS = 24


def paragraphs(text: ColumnOrName) -> Column:
    """Split ``text`` into trimmed, non-blank lines. Null yields an empty array."""
    return array_remove(
        transform(split(nvl(text, lit("")), "\n"), lambda line: trim_whitespace(line)),
        "",
    )


def paragraph_digests(text: ColumnOrName) -> Column:
    """Return the distinct ``xxhash64`` values of the :func:`paragraphs`."""
    return array_distinct(
        transform(paragraphs(text), lambda paragraph: xxhash64(paragraph))
    )


def fingerprint(text: ColumnOrName, width: int = DEFAULT_WIDTH) -> Column:
    """Build a string of at most ``3 * width`` cells, enough to recover about ``1.5 * width`` differing paragraphs.

    Texts with the same set of paragraphs have the same fingerprint. Null or blank text yields the empty string.
    """
    return _serialize_table(_table(paragraph_digests(text), lit(width)))


def reconcile(
    old: ColumnOrName, new: ColumnOrName, width: int = DEFAULT_WIDTH
) -> Column:
    """Recover the sorted ``removed`` and ``added`` digests from two fingerprints of the given ``width``.

    If the struct's ``is_complete`` is false, the result is partial and wider fingerprints are needed. A null
    fingerprint is treated as that of an empty text.
    """
    return _peel(
        _subtract(
            _deserialize_table(as_column(old)), _deserialize_table(as_column(new))
        ),
        lit(width),
    )


def compare_versions(
    df: DataFrame, old_column: str, new_column: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare two text columns by fingerprint, quadrupling the table width until the difference is fully decoded.

    Adds ``old_fingerprint`` and ``new_fingerprint``, the sorted digests ``removed`` and ``added``, the ``table_width``
    that recovered them, and ``likeness``: the Jaccard similarity of the two paragraph sets.

    Null text is treated as empty, and two texts without paragraphs have similarity 1. Paragraph order and duplicates
    are ignored. Every row is kept and compared independently, without truncation.
    """
    if not 1 <= width <= _MAX_WIDTH:
        raise ValueError(f"the width must lie between 1 and {_MAX_WIDTH}, not {width}")
    temp_columns = [
        unique_column_name(df, prefix)
        for prefix in ("old", "new", "old_table", "new_table", "first_try", "outcome")
    ]
    old, new, old_table, new_table, first_attempt, decoded = map(col, temp_columns)
    retry_widths = [
        width * _WIDTH_GROWTH_FACTOR**i
        for i in range(1, 16)
        if width * _WIDTH_GROWTH_FACTOR**i <= _MAX_WIDTH
    ]

    def retry(acc: Column, retry_width: Column) -> Column:
        difference = _sum_cells(
            concat(
                _cell_entries(old, 1, retry_width), _cell_entries(new, -1, retry_width)
            )
        )
        return when(acc["is_complete"], acc).otherwise(_peel(difference, retry_width))

    exprs = [
        paragraph_digests(column(old_column)),
        paragraph_digests(column(new_column)),
        _table(old, lit(width)),
        _table(new, lit(width)),
        _peel(_subtract(old_table, new_table), lit(width)),
        aggregate(lit(retry_widths).cast("array<int>"), first_attempt, retry),
    ]
    for name, expr in zip(temp_columns, exprs):
        df = df.withColumn(name, expr)
    intersection_size = size(old) - size(decoded["removed"])
    union_size = size(old) + size(decoded["added"])
    results = struct(
        _serialize_table(old_table).alias("old_fingerprint"),
        _serialize_table(new_table).alias("new_fingerprint"),
        decoded["removed"].alias("removed"),
        decoded["added"].alias("added"),
        decoded["width"].alias("table_width"),
        when(union_size > 0, intersection_size / union_size)
        .otherwise(1.0)
        .alias("likeness"),
    )
    return expand_struct(df, results).drop(*temp_columns)


def _cell(index: Column, count: Column, digest: Column, checksum: Column) -> Column:
    return struct(
        index.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build the per-cell entries for inserting each of ``digests`` with the given ``count``."""

    def build_entries(digest: Column) -> Column:
        indices = [
            (row * width + pmod(xxhash64(lit(row), digest), width)).cast("int")
            for row in range(_NUM_HASHES)
        ]
        return array(
            *(_cell(index, lit(count), digest, xxhash64(digest)) for index in indices)
        )

    return flatten(transform(digests, build_entries))


def _sum_cells(entries: Column) -> Column:
    """Aggregate ``entries`` by cell index into a table. Sorting keeps the cost independent of the table width."""

    def add_entry(acc: Column, entry: Column) -> Column:
        xors = (acc[name].bitwiseXOR(entry[name]) for name in ("digest", "checksum"))
        return _cell(acc["place"], acc["count"] + entry["count"], *xors)

    def sum_runs(sorted_entries: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~get(sorted_entries, i)["place"].eqNullSafe(
                get(sorted_entries, i - 1)["place"]
            )

        def sum_run(start: Column, end: Column) -> Column:
            return aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                sorted_entries[start],
                add_entry,
            )

        boundaries = F.filter(sequence(lit(0), size(sorted_entries)), is_boundary)
        return let(
            boundaries,
            lambda offsets: transform(
                F.slice(offsets, 2, size(offsets)),
                lambda end, i: sum_run(offsets[i], end),
            ),
        )

    cells = let(sort_array(entries), sum_runs)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["checksum"] != 0),
    )


def _table(digests: Column, width: Column) -> Column:
    return _sum_cells(_cell_entries(digests, 1, width))


def _subtract(old: Column, new: Column) -> Column:
    negated = transform(
        new,
        lambda cell: _cell(
            cell["place"], -cell["count"], cell["digest"], cell["checksum"]
        ),
    )
    return _sum_cells(concat(old, negated))


def _peel(difference: Column, width: Column) -> Column:
    def make_state(
        cells: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        return struct(
            cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            made_progress.alias("goes_on"),
        )

    def get_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (xxhash64(cell["digest"]) == cell["checksum"]),
        )
        return array_distinct(pure_cells["digest"])

    def peel_round(state: Column, _: Column) -> Column:
        def peel_digests(digests: Column) -> Column:
            cells = _sum_cells(
                concat(
                    state["cells"],
                    _cell_entries(digests[0], -1, width),
                    _cell_entries(digests[1], 1, width),
                )
            )
            removed = concat(state["removed"], digests[0])
            added = concat(state["added"], digests[1])
            return make_state(
                cells, removed, added, size(digests[0]) + size(digests[1]) > 0
            )

        pure_digests = array(
            get_pure_digests(state["cells"], 1), get_pure_digests(state["cells"], -1)
        )
        return when(
            state["goes_on"] & (size(state["cells"]) > 0),
            let(pure_digests, peel_digests),
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        recovered = [
            sort_array(state[name]).alias(name) for name in ("removed", "added")
        ]
        return struct(
            *recovered,
            (size(state["cells"]) == 0).alias("is_complete"),
            width.alias("width"),
        )

    empty_array = array().cast("array<long>")
    initial_state = make_state(difference, empty_array, empty_array, lit(True))
    return aggregate(
        array_repeat(lit(0), _PEEL_ROUNDS), initial_state, peel_round, finalize
    )


def _serialize_table(table: Column) -> Column:
    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ":",
            *(F.hex(cell[name]) for name in ("place", "count", "digest", "checksum")),
        )

    return array_join(transform(table, serialize_cell), " ")


def _deserialize_table(text: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _cell(
            *(
                conv(fields[i], 16, -10).cast(dtype)
                for i, dtype in enumerate(("int", "int", "long", "long"))
            )
        )

    cells = array_remove(split(nvl(text, lit("")), " "), "")
    return transform(cells, lambda cell: let(split(cell, ":"), parse_cell))
