"""Title normalisation and the join key used to match titles across sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.arrays import evaluate_once
from recordflow.functions.text import fold_case_and_accents

# Changing these values invalidates stored keys. They set how many leading code points of a title
# are used, which words are ignored, and the length up to which a key is too generic
# ("editorial", "book reviews") to identify a work.
KEY_PREFIX_LENGTH = 500
STOP_WORDS = (
    "the",
    "a",
    "an",
    "of",
    "to",
    "in",
    "for",
    "on",
    "by",
    "with",
    "at",
    "from",
)
GENERIC_TITLE_LENGTH = 20

_WORD_CHARS = r"\p{L}\p{N}_"
# Matches any non-letter character, plus any stop word that directly follows a separator.
_NOISE_PATTERN = (
    rf"[^{_WORD_CHARS}](?:(?:{'|'.join(STOP_WORDS)})(?![{_WORD_CHARS}]))?|[\p{{N}}_]"
)


def normalize_title(title: Column, strip_closing_tags: bool = False) -> Column:
    """Fold case and accents, then strip opening tags, stop words and non-letters; null gives ''.

    The letters in closing tags are retained unless `strip_closing_tags` is set, so
    'On <i>X. yz</i> 2' becomes 'xyzi'.
    """
    tag_prefix = "</?" if strip_closing_tags else "<"
    folded = fold_case_and_accents(F.substring(title, 1, KEY_PREFIX_LENGTH))
    untagged = F.regexp_replace(folded, rf"{tag_prefix}[{_WORD_CHARS}][^>\n]*>", "")
    padded = F.concat(F.lit(" "), untagged)
    return F.coalesce(F.regexp_replace(padded, _NOISE_PATTERN, ""), F.lit(""))


def distinctive(normalized_title: Column) -> Column:
    """Return the normalised title if it is long enough to use as a join key, otherwise null."""
    return F.when(F.length(normalized_title) > GENERIC_TITLE_LENGTH, normalized_title)


def title_key(title: Column) -> Column:
    """Build the join key for a raw title: its normalised form if `distinctive`, otherwise null."""
    return evaluate_once(normalize_title(title), distinctive)
