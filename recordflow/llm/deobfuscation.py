"""Transducers that reverse common obfuscations of addresses and numbers while tracking offsets."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter

import regex

# Cyrillic letters, Greek letters and punctuation, mapped to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅ", "aeopcyxijsdhqwABEKMHOPCTYXIJS")),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX")),
    **dict(zip("‐‑‒–−。｡", "-----..")),
}
# Words for the digits 0 to 9 in English, German, French and Spanish.
ENGLISH_DIGITS = "zero one two three four five six seven eight nine"
NON_ENGLISH_DIGITS = (
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Words that appear next to "at" in ordinary prose, and common top-level domains for email.
WORDS_BEFORE_AT = (
    "are available here is it look looked me meet met online us was work worked works"
)
WORDS_AFTER_AT = (
    "a an another any each every her his its my our some that the their this your"
)
TOP_LEVEL_DOMAINS = (
    "au biz ca ch co com de edu es eu example fr gov info io net nl org ru uk"
)

_WORD_TO_DIGIT = {"oh": "0"} | {
    word: str(digit)
    for digit_words in (ENGLISH_DIGITS, *NON_ENGLISH_DIGITS)
    for digit, word in enumerate(digit_words.split())
}
_ENGLISH_DIGIT_PATTERN = "|".join(ENGLISH_DIGITS.split())
_DIGIT_WORD_PATTERN = "|".join(_WORD_TO_DIGIT)
_UNUSUAL_CHAR_PATTERN = "[^\\x00-\\x7fÀ-ɏ]"
_INVISIBLE_CHAR_PATTERN = "[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]"
_OPEN, _CLOSE = r"[\[({<_] ?", r" ?[\])}>_]"
_AT_PATTERN = rf" ?{_OPEN}(?:at|@){_CLOSE} ?| @ |&#64;"
_MARKED_DOT_PATTERN = rf" ?{_OPEN}(?:dot|\.){_CLOSE} ?|-dot-|&#46;"
_DOT_PATTERN = f"{_MARKED_DOT_PATTERN}| dot "
_USERNAME_LIKE_PATTERN = r"(?:[a-z][._]?[0-9]+|[a-z0-9](?:[._]| dot )[a-z]+)"
_COMMON_HOST_PATTERN = r"(?:[a-z0-9-]++\.)+(?:com|edu|gov|net|org)\b"
_BEFORE_AT, _AFTER_AT, _TOP = (
    f"(?:{'|'.join(words.split())})"
    for words in (WORDS_BEFORE_AT, WORDS_AFTER_AT, TOP_LEVEL_DOMAINS)
)

# Prefilter: if this pattern does not match, the transducers add no digits or @ signs to the text.
OBFUSCATION_HINT_PATTERN = rf"{_UNUSUAL_CHAR_PATTERN}|(?i:\b(?:{_DIGIT_WORD_PATTERN})\b|{_AT_PATTERN}|{_DOT_PATTERN}| at \S+\.\w)"


class OffsetMap:
    """Maps offsets in a transducer's output back to offsets in its input."""

    def __init__(self):
        self._edits = [(-1, 0, -1, 0)]

    def record(self, start: int, end: int, output_length: int) -> None:
        """Record that the input from `start` to `end` was replaced by `output_length` characters."""
        _, output_end, _, input_end = self._edits[-1]
        output_start = output_end + start - input_end
        self._edits.append((output_start, output_start + output_length, start, end))

    def source_of(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at `position`."""
        edit_index = bisect_right(self._edits, position, key=itemgetter(0)) - 1
        _, output_end, input_start, input_end = self._edits[edit_index]
        if position < output_end:
            return input_start, input_end
        input_position = input_end + position - output_end
        return input_position, input_position + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of a pattern and leaves the rest of the text unchanged."""

    pattern: "re.Pattern | regex.Pattern"
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, OffsetMap]:
        offset_map = OffsetMap()

        def replace_match(match: re.Match) -> str:
            output = self.rewrite(match[0])
            if len(output) != len(match[0]):
                offset_map.record(*match.span(), len(output))
            return output

        return self.pattern.sub(replace_match, text), offset_map


def _normalise_character(character: str) -> str:
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalised = HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalised if len(normalised) == 1 and normalised.isascii() else character


def _words_to_digits(spelled: str) -> str:
    return "".join(
        _WORD_TO_DIGIT.get(word, word) for word in re.findall(r"\w+", spelled.lower())
    )


TRANSDUCERS = (
    Transducer(re.compile(f"{_INVISIBLE_CHAR_PATTERN}+"), lambda _: ""),
    Transducer(
        re.compile(f"{_UNUSUAL_CHAR_PATTERN}+"),
        lambda chars: "".join(map(_normalise_character, chars)),
    ),
    # Words such as "un", "dos" and "oh" count as digits only in a sequence of at least three.
    Transducer(
        re.compile(
            rf"(?i)\b(?:(?:{_DIGIT_WORD_PATTERN})(?:(?:,? |-)(?:{_DIGIT_WORD_PATTERN})\b){{2,}}+"
            rf"|(?:{_ENGLISH_DIGIT_PATTERN})(?:[ -](?:{_ENGLISH_DIGIT_PATTERN}))?\b)"
        ),
        _words_to_digits,
    ),
    Transducer(re.compile(r"(?i)\bplus ?(?=[0-9])"), lambda _: "+"),
    Transducer(
        re.compile(r"(?<!\S)\w(?: [\w@.+-](?!\w)){7,}+"), lambda chars: chars[::2]
    ),
    # Bare "at" and "dot" are common words. To limit false positives, a bare "at" is rewritten only
    # before an explicitly obfuscated dot, after a username-like local part, or before a spelled-out
    # host with a known top-level domain, unless the adjacent words suggest ordinary prose.
    Transducer(
        regex.compile(
            rf"(?i){_AT_PATTERN}| at (?=[a-z0-9.-]{{1,253}}?(?:{_MARKED_DOT_PATTERN}))|-at-(?=[a-z0-9]++-dot-)"
            rf"| at (?<={_USERNAME_LIKE_PATTERN} at )(?={_COMMON_HOST_PATTERN}|[a-z0-9.-]++ dot )"
            rf"| at (?<!\b{_BEFORE_AT} at )(?!{_AFTER_AT} )(?=(?:[a-z0-9.-]++ dot ){{1,5}}{_TOP}\b)"
        ),
        lambda _: "@",
    ),
    Transducer(
        re.compile(rf"(?i){_DOT_PATTERN}|(?<=[0-9]) point (?=[0-9])"), lambda _: "."
    ),
)


class DeobfuscatedText:
    """Deobfuscated `text` whose spans can be mapped back to offsets in the source."""

    def __init__(self, source: str):
        self.text, self._alignments = source, []
        for transducer in TRANSDUCERS:
            self.text, offset_map = transducer.apply(self.text)
            self._alignments.append(offset_map)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for offset_map in reversed(self._alignments):
            start = offset_map.source_of(start)[0]
            end = offset_map.source_of(end - 1)[1]
        return start, end
