"""English word stems by the rules that M. F. Porter published in 1980.

A word is read as a string of ``v`` (vowel) and ``c`` (consonant) letters.  Its
measure, the number of times a consonant follows a vowel, tells how much of a
word a suffix leaves; each rule names the measure that it needs.  Two later corrections of the rules are used: ``bli`` becomes ``ble``
and ``logi`` becomes ``log``.
"""

from __future__ import annotations

import re

#: Suffix and what replaces it, where the rest has a measure over 0.
DERIVED = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize", "bli": "ble", "alli": "al",
    "entli": "ent", "eli": "e", "ousli": "ous", "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al",
    "iveness": "ive", "fulness": "ful", "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble", "logi": "log",
}
FORMED = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
#: Suffixes that go where the rest has a measure over 1.
DROPPED = (
    "al ance ence er ic able ible ant ement ment ent sion tion ou ism ate iti ous ive ize"
).split()


def _kinds(word: str) -> str:
    """``y`` is a vowel after a consonant."""
    kinds = ""
    for letter in word:
        kinds += "v" if letter in "aeiou" or letter == "y" and kinds.endswith("c") else "c"
    return kinds


def _measure(word: str) -> int:
    return _kinds(word).count("vc")


def _ending(suffixes) -> re.Pattern:
    """Matches the longest of the suffixes at a word's end."""
    return re.compile(f"({'|'.join(sorted(suffixes, key=len, reverse=True))})$")


_DERIVED, _FORMED, _DROPPED = _ending(DERIVED), _ending(FORMED), _ending(DROPPED)


def _short_end(word: str) -> bool:
    """Consonant, vowel, consonant other than w, x and y: *hop*, but not *snow*."""
    return _kinds(word).endswith("cvc") and word[-1] not in "wxy"


def _double_end(word: str) -> bool:
    return word[-1:] == word[-2:-1] and _kinds(word).endswith("c")


def _inflection(word: str) -> str:
    """Plurals, past tenses and -ing forms; a final y after a vowel sound becomes i."""
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif word.endswith("s") and not word.endswith("ss"):
        word = word[:-1]
    if word.endswith("eed"):
        word = word[:-1] if _measure(word[:-3]) else word
    elif (cut := re.match(r"(.*)(?:ed|ing)$", word)) and "v" in _kinds(cut[1]):
        word = cut[1]
        if word.endswith(("at", "bl", "iz")) or _measure(word) == 1 and _short_end(word) and not _double_end(word):
            word += "e"
        elif _double_end(word) and word[-1] not in "lsz":
            word = word[:-1]
    return word[:-1] + "i" if word.endswith("y") and "v" in _kinds(word[:-1]) else word


def stem(word: str | None) -> str | None:
    """The stem of a lower-case word; words of one or two letters stay as they are."""
    if word is None or len(word) < 3:
        return word
    word = _inflection(word)
    for ending, new in ((_DERIVED, DERIVED), (_FORMED, FORMED)):
        found = ending.search(word)
        if found and _measure(word[: found.start()]):
            word = word[: found.start()] + new[found[0]]
    found = _DROPPED.search(word)
    if found:
        # The letter before -ion stays.
        rest = word[: found.start() + found[0].endswith("ion")]
        word = rest if _measure(rest) > 1 else word
    if word.endswith("e"):
        rest = word[:-1]
        word = rest if _measure(rest) > 1 or _measure(rest) == 1 and not _short_end(rest) else word
    return word[:-1] if word.endswith("ll") and _measure(word[:-1]) > 1 else word
