"""Case folding, accent folding and word tokenization as native Spark expressions."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP_PATTERN = r"</?\w[^<>]*>"

# Hangul syllables are decomposed algorithmically (The Unicode Standard, section 3.12).
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_LEADS = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_TAILS = range(0x11A8, 0x11C3)
_LAST_PLANE_WITH_DECOMPOSITIONS = 2


def fold_case_and_accents(text: Column) -> Column:
    """Lower-case the text, decompose it to NFD and drop the nonspacing marks.

    Spark has no Unicode normaliser, so each precomposed character is translated to its base.
    ASCII text, the common case, takes a fast path. Only text containing Hangul or one of the few
    other letters with multi-character decompositions is processed character by character.
    """
    base_chars, expansions = _build_decomposition_maps()
    lowered = F.lower(text)
    expanded = F.array_join(F.transform(F.split(lowered, ""), _decompose_hangul), "")
    for letter, replacement in expansions.items():
        expanded = F.regexp_replace(expanded, letter, replacement)
    needs_expansion = text.rlike(
        f"[{chr(_HANGUL_SYLLABLES[0])}-{chr(_HANGUL_SYLLABLES[-1])}{''.join(expansions)}]"
    )
    decomposed = F.when(needs_expansion, expanded).otherwise(lowered)
    translated = F.translate(
        decomposed, "".join(base_chars), "".join(base_chars.values())
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, lowered).otherwise(
        F.regexp_replace(translated, r"\p{Mn}+", "")
    )


def words(text: Column) -> Column:
    """Split text into case- and accent-folded alphanumeric tokens; null gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(fold_case_and_accents(text), F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def squeeze(text: Column) -> Column:
    """Build a name match key from the folded letters and digits, or null if there are none."""
    return null_if_empty(
        F.regexp_replace(fold_case_and_accents(text), r"[^\p{L}\p{N}]+", "")
    )


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def full_name(person: Column) -> Column:
    """Join a struct's given and family names with a space, or return '' if both are null."""
    return F.concat_ws(" ", person["given"], person["family"])


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding spaces; invalid input returns null."""
    return F.when(text.rlike(r"\A *[+-]?\d+ *\z"), text).try_cast("bigint")


@cache
def _build_decomposition_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Map non-Hangul precomposed characters to their decompositions without nonspacing marks.

    Returns one map for single-character results and one for multi-character expansions.
    """
    base_chars, expansions = {}, {}
    for code_point in range((_LAST_PLANE_WITH_DECOMPOSITIONS + 1) << 16):
        character = chr(code_point)
        decomposed = unicodedata.normalize("NFD", character)
        if decomposed != character and code_point not in _HANGUL_SYLLABLES:
            stripped = "".join(
                char for char in decomposed if unicodedata.category(char) != "Mn"
            )
            if len(stripped) == 1:
                base_chars[character] = stripped
            elif character.isalpha():
                expansions[character] = stripped
    return base_chars, expansions


def _decompose_hangul(character: Column) -> Column:
    def get_jamo(code_points: range, index: Column) -> Column:
        return F.substr(
            F.lit("".join(map(chr, code_points))), index.cast("int") + 1, F.lit(1)
        )

    syllable_index = F.ascii(character) - _HANGUL_SYLLABLES[0]
    tail_count = len(_TAILS) + 1
    jamo = F.concat_ws(
        "",
        get_jamo(_LEADS, syllable_index / (tail_count * len(_VOWELS))),
        get_jamo(_VOWELS, syllable_index % (tail_count * len(_VOWELS)) / tail_count),
        F.when(
            syllable_index % tail_count > 0,
            get_jamo(_TAILS, syllable_index % tail_count - 1),
        ),
    )
    return F.when(
        syllable_index.between(0, len(_HANGUL_SYLLABLES) - 1), jamo
    ).otherwise(character)
