"""One spelling for every maker, model, colour, fuel, state and body type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from platebook.schema import UNKNOWN
from platebook.settings import FUEL_FAMILIES

# Unicode White_Space plus the separators U+001C to U+001F; the highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_WHITESPACE_SQL = "'" + "".join(rf"\u{ord(space):04x}" for space in WHITESPACE) + "'"
_SEPARATOR_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f_-]+"
_ASCII_WORDS_PATTERN = r"\A[A-Za-z]++(?:[ _-][A-Za-z]++)*+\z"
_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_INNER_WORD_BOUNDARY_PATTERN = rf"[^ {_CASED_CHARS}](?=[{_CASED_CHARS}])"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; `trim` would leave tabs and Unicode spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalise_label(col_name: str) -> Column:
    """Normalise the values in column `col_name` to their canonical labels.

    Null becomes Unknown. Other text is stripped, each run of whitespace, underscores and hyphens
    becomes one space, and each run of cased letters is title-cased: `410d` becomes `410D` and
    `F.D. PORT` becomes `F.D. Port`. The result is not stripped again, so `-x` becomes ` X`.

    Most labels are plain ASCII words and take a fast path at a third of the general path's cost.
    """
    collapsed = f"regexp_replace(btrim({col_name}, {_WHITESPACE_SQL}), r'{_SEPARATOR_PATTERN}', ' ')"
    # initcap only starts a word after a space, so insert a temporary space at other word starts.
    # A tab, which cannot occur in the collapsed text, marks those spaces for removal.
    spaced = rf"regexp_replace({collapsed}, r'{_INNER_WORD_BOUNDARY_PATTERN}', '$0\t ')"
    return F.expr(rf"""
        CASE WHEN {col_name} IS NULL THEN '{UNKNOWN}'
             WHEN {col_name} RLIKE r'{_ASCII_WORDS_PATTERN}'
               THEN initcap(replace(replace({col_name}, '_', ' '), '-', ' '))
             ELSE replace(initcap({spaced}), '\t ')
        END
        """)


def fuel_family(fuel: Column | str, families: Sequence[str] = FUEL_FAMILIES) -> Column:
    """Map a fuel label to the first matching prefix in `families`, falling back to the label."""
    prefix_matches = (
        F.when(F.startswith(fuel, F.lit(family)), family) for family in families
    )
    return F.coalesce(*prefix_matches, fuel)
