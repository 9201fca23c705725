"""Fill-in-the-middle (FIM) examples (Bavarian et al. 2022), split using repeated regex captures.

Each text is split at two points and its middle moved to the end, so that a left-to-right model
learns infilling. The regex library records every capture of a repeated group, so one full match of
``(unit)*`` gives the unit count and end offsets, from which both split points are selected. All
random draws are derived from a hash of the document ID, so task retries produce the same examples.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations
from operator import or_

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from limnoflow.llm.tables import doc_id
from limnoflow.llm.tasks import row_udf, sanitize_text

# Supported split units. Each pattern segments any text completely and unambiguously.
UNIT_PATTERNS = {
    "character": r".",
    "word": r"\S++\s*+|\s++",
    "line": r"[^\n]++\n?|\n",
}
_COMPILED_UNIT_PATTERNS = {
    name: (regex.compile(unit, regex.DOTALL), regex.compile(f"({unit})*", regex.DOTALL))
    for name, unit in UNIT_PATTERNS.items()
}

# The regex library uses about 100 bytes of memory per capture.
_CHARACTERS_PER_MATCH = 1 << 20


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for generating FIM examples.

    Attributes:
        unit: A key of ``UNIT_PATTERNS``. Words include trailing whitespace, and lines include
            their newline.
        percent: The percentage of documents to transform.
        suffix_first_percent: The percentage of transformed documents in ``spm``
            (suffix-prefix-middle) format; the rest use ``psm`` (prefix-suffix-middle).
        seed: The random seed. Change it, e.g. per epoch, for different split points and formats.
        markers: The sentinel tokens that precede the prefix, suffix and middle.
    """

    unit: str = "character"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        percentages = (self.percent, self.suffix_first_percent)
        if self.unit not in UNIT_PATTERNS or not all(
            0 <= percent <= 100 for percent in percentages
        ):
            raise ValueError(f"not a usable infilling: {self}")
        # Overlapping markers could produce false matches at the boundary between marker and text.
        has_nested = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        suffixes = tuple(
            marker[i:] for marker in self.markers for i in range(1, len(marker))
        )
        if has_nested or any(marker.startswith(suffixes) for marker in self.markers):
            raise ValueError(
                f"markers must not overlap themselves or each other: {self.markers}"
            )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transformation to each row's full text, without a shuffle.

    A text stays ``plain`` if it is not sampled, contains a marker, or is null or empty. Equal split
    points give an empty middle. Rows with the same ID get the same random draws, as do all rows
    with a null ID. Extra columns are ignored regardless of their names, and empty input gives an
    empty result.

    Returns:
        One row per input row, with ``doc_id``, the unit count ``n``, ``form`` (``plain``, ``psm``
        or ``spm``), ``prefix_chars`` and ``middle_chars`` (null if plain), and ``output``.
    """
    digest = sha2(concat_ws("", lit(f"{config.seed}:"), "doc_id"), 256)
    draws = {f"h{i}": conv(substring("digest", 8 * i + 1, 8), 16, 10) for i in range(4)}
    split_udf = row_udf(
        partial(_choose_split_offsets, config.unit), "n long, first int, second int"
    )
    with_splits = (
        docs.select(doc_id(), sanitize_text().alias("text"))
        .withColumn("digest", digest)
        .withColumns({name: draw.cast("long") for name, draw in draws.items()})
        .withColumn("cut", split_udf("text", "h0", "h1"))
    )

    text = col("text")
    start = col("cut.first")
    end = col("cut.second")
    is_ineligible = reduce(or_, map(text.contains, config.markers), text == "")
    form = (
        when(is_ineligible | (col("h2") % 100 >= config.percent), "plain")
        .when(col("h3") % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    segments = (
        left(text, start),
        substr(text, end + 1),
        text.substr(start + 1, end - start),
    )
    prefix, suffix, middle = (
        [lit(m), segment] for m, segment in zip(config.markers, segments)
    )
    output = (
        when(col("form") == "psm", concat(*prefix, *suffix, *middle))
        .when(col("form") == "spm", concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    is_transformed = col("form") != "plain"
    return with_splits.withColumn("form", form).select(
        "doc_id",
        "cut.n",
        "form",
        when(is_transformed, start).cast("long").alias("prefix_chars"),
        when(is_transformed, end - start).cast("long").alias("middle_chars"),
        output.alias("output"),
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` of :func:`fill_in_middle`."""
    prefix_marker, suffix_marker, middle_marker = config.markers

    def extract_between(start: str, end: str) -> Column:
        return substring_index(substring_index(output, end, 1), start, -1)

    middle = substring_index(output, middle_marker, -1)
    psm = (
        extract_between(prefix_marker, suffix_marker),
        middle,
        extract_between(suffix_marker, middle_marker),
    )
    spm = (
        extract_between(prefix_marker, middle_marker),
        middle,
        extract_between(suffix_marker, prefix_marker),
    )
    restored = when(form == "psm", concat(*psm)).when(form == "spm", concat(*spm))
    return restored.otherwise(output)


def find_unit_ends(
    text: str, unit: str, chunk_size: int = _CHARACTERS_PER_MATCH
) -> Sequence[int]:
    """Return the end offset of each unit in the text, using a single full match where possible.

    To bound the regex library's memory usage, text longer than ``chunk_size`` is matched in chunks.
    Each chunk is extended to the end of its last unit, so chunking does not affect the result.
    """
    unit_pattern, repeated_pattern = _COMPILED_UNIT_PATTERNS[unit]
    if len(text) <= chunk_size:
        return repeated_pattern.fullmatch(text).ends(1)
    offsets, start = array("i"), 0
    while start < len(text):
        ends = repeated_pattern.fullmatch(text, start, start + chunk_size).ends(1)
        start = ends[-1] = unit_pattern.match(
            text, ends[-2] if len(ends) > 1 else start
        ).end()
        offsets.fromlist(ends)
    return offsets


def _choose_split_offsets(unit: str, text: str, *draws: int) -> tuple[int, int, int]:
    """Return the unit count and the sorted offsets of the unit boundaries the two draws select."""
    ends = find_unit_ends(text, unit)
    boundaries = sorted(draw % (len(ends) + 1) for draw in draws)
    return len(ends), *(ends[index - 1] if index else 0 for index in boundaries)
