"""Free-text address clean-up: lower-case, then expand common abbreviations.

For each rule, in order, three replacements run one after another:

a. the abbreviation as a whole word (no ASCII letter, digit or underscore on
   either side) becomes the long form;
b. the literal ``abbr.`` becomes the long form, even inside a word, so
   ``west.`` turns into ``westreet`` (``strict=True`` skips this step);
c. the literal ``long.`` loses its dot.

Nothing is trimmed or collapsed and NULL stays NULL.  Word boundaries are
spelled out as ASCII classes because Java's ``\\b`` treats accented letters as
word characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Abbreviation rules, applied in this order: (abbreviation, long form).
ADDRESS_RULES: tuple[tuple[str, str], ...] = (
    ("st", "street"),
    ("ave", "avenue"),
    ("dr", "drive"),
    ("ln", "lane"),
)

# Output column suffixes for steps a, b and c of each rule, in rule order; the
# last one names the final result.
ADDRESS_STEP_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("_st", "_st_dot", "_st_dot_no_period"),
    ("_ave", "_ave_dot", "_ave_final"),
    ("_dr", "_dr_dot", "_dr_final"),
    ("_ln", "_ln_dot", "_final"),
)

_WORD_CHAR = "A-Za-z0-9_"

Step = Callable[[Column], Column]


def _whole_word(abbr: str) -> str:
    return f"(?<![{_WORD_CHAR}]){abbr}(?![{_WORD_CHAR}])"


def address_steps(strict: bool = False) -> list[tuple[str, Step]]:
    """The clean-up after lower-casing, as (column suffix, step) pairs in
    order; each step maps the previous value to the next."""
    steps: list[tuple[str, Step]] = []
    for (abbr, long), (word, dot, final) in zip(ADDRESS_RULES, ADDRESS_STEP_COLUMNS):
        steps.append((word, lambda c, a=abbr, l=long: F.regexp_replace(c, _whole_word(a), l)))
        if not strict:
            steps.append((dot, lambda c, a=abbr, l=long: F.replace(c, F.lit(f"{a}."), F.lit(l))))
        steps.append((final, lambda c, l=long: F.replace(c, F.lit(f"{l}."), F.lit(l))))
    return steps


def standardize_address_column(address: Column | str, strict: bool = False) -> Column:
    """The final cleaned address as one expression."""
    value = F.lower(F.col(address) if isinstance(address, str) else address)
    for _, step in address_steps(strict):
        value = step(value)
    return value


def standardize_address(
    df: DataFrame,
    column: str,
    keep_steps: bool = True,
    strict: bool = False,
    prefix: str = "standardized_address",
) -> DataFrame:
    """Add the cleaned address to ``df``.

    With ``keep_steps`` every intermediate step becomes a column named
    ``prefix + suffix`` (thirteen in the default mode, each computed from the
    previous column); otherwise only ``prefix + "_final"`` is added.
    """
    if not keep_steps:
        return df.withColumn(f"{prefix}_final", standardize_address_column(column, strict))
    out = df.withColumn(prefix, F.lower(F.col(column)))
    prev = prefix
    for suffix, step in address_steps(strict):
        out = out.withColumn(prefix + suffix, step(F.col(prev)))
        prev = prefix + suffix
    return out
