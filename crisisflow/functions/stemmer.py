"""English Snowball (Porter2) stemmer.

A plain implementation of the published rules (M. F. Porter, "Snowball: A
language for stemming algorithms", 2001; the English stemmer's 2001
definition).  Spark has no stemmer, so this is the one piece of per-word
Python in the library.  It is applied through Arrow-batched pandas UDFs
(see ``crisisflow.functions.stemming``) with a memo per batch, so each
distinct word is stemmed once per batch however often it occurs.
"""

from __future__ import annotations

_VOWELS = frozenset("aeiouy")
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_LI_ENDINGS = frozenset("cdeghkmnrt")

# Words with an irregular stem, and words that stay as they are.
_EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left alone once step 1a has run.
_AFTER_1A = frozenset(
    ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"])
# Prefixes whose end marks the start of R1.
_R1_PREFIXES = ("gener", "commun", "arsen")

_STEP2 = (
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"),
    ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
    ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"), ("ousli", "ous"),
    ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
    ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"), ("ogi", "og"),
    ("li", ""),
)
_STEP3 = (
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"),
    ("iciti", "ic"), ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
)
_STEP4 = (
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate",
    "iti", "ous", "ive", "ize", "ion", "al", "er", "ic",
)


def _is_vowel(ch: str) -> bool:
    return ch in _VOWELS


def _regions(word: str) -> tuple[int, int]:
    def after_vc(start: int) -> int:
        for i in range(start + 1, len(word)):
            if not _is_vowel(word[i]) and _is_vowel(word[i - 1]):
                return i + 1
        return len(word)

    r1 = None
    for prefix in _R1_PREFIXES:
        if word.startswith(prefix):
            r1 = len(prefix)
            break
    if r1 is None:
        r1 = after_vc(0)
    r2 = after_vc(r1) if r1 < len(word) else len(word)
    return r1, r2


def _short_syllable_at_end(word: str) -> bool:
    n = len(word)
    if n >= 3:
        a, b, c = word[-3], word[-2], word[-1]
        return (not _is_vowel(a)) and _is_vowel(b) and (not _is_vowel(c)) and c not in "wxY"
    if n == 2:
        return _is_vowel(word[0]) and not _is_vowel(word[1])
    return False


def _is_short(word: str, r1: int) -> bool:
    return r1 >= len(word) and _short_syllable_at_end(word)


def _has_vowel(part: str) -> bool:
    return any(_is_vowel(ch) for ch in part)


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ied") or w.endswith("ies"):
        return w[:-2] if len(w) > 4 else w[:-1]
    if w.endswith("us") or w.endswith("ss"):
        return w
    if w.endswith("s"):
        if _has_vowel(w[:-2]):
            return w[:-1]
    return w


def _step1b(w: str, r1: int) -> str:
    for suf in ("eedly", "eed"):
        if w.endswith(suf):
            if len(w) - len(suf) >= r1:
                return w[: -len(suf)] + "ee"
            return w
    for suf in ("ingly", "edly", "ing", "ed"):
        if w.endswith(suf):
            stem = w[: -len(suf)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if stem.endswith(_DOUBLES):
                return stem[:-1]
            if _is_short(stem, r1):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if len(w) > 2 and w[-1] in "yY" and not _is_vowel(w[-2]):
        return w[:-1] + "i"
    return w


def _step2(w: str, r1: int) -> str:
    for suf, rep in _STEP2:
        if w.endswith(suf):
            start = len(w) - len(suf)
            if start < r1:
                return w
            if suf == "ogi":
                return w[:start] + rep if start > 0 and w[start - 1] == "l" else w
            if suf == "li":
                return w[:start] if start > 0 and w[start - 1] in _LI_ENDINGS else w
            return w[:start] + rep
    return w


def _step3(w: str, r1: int, r2: int) -> str:
    for suf, rep in _STEP3:
        if w.endswith(suf):
            start = len(w) - len(suf)
            if start < r1:
                return w
            if suf == "ative" and start < r2:
                return w
            return w[:start] + rep
    return w


def _step4(w: str, r2: int) -> str:
    for suf in _STEP4:
        if w.endswith(suf):
            start = len(w) - len(suf)
            if start < r2:
                return w
            if suf == "ion":
                return w[:start] if start > 0 and w[start - 1] in "st" else w
            return w[:start]
    return w


def _step5(w: str, r1: int, r2: int) -> str:
    if w.endswith("e"):
        start = len(w) - 1
        if start >= r2:
            return w[:-1]
        if start >= r1 and not _short_syllable_at_end(w[:-1]):
            return w[:-1]
        return w
    if w.endswith("l"):
        start = len(w) - 1
        if start >= r2 and start > 0 and w[start - 1] == "l":
            return w[:-1]
    return w


def stem(word: str) -> str:
    """Porter2 stem of one word, applied to the word as it is."""
    if word in _EXCEPTIONS:
        return _EXCEPTIONS[word]
    if len(word) <= 2:
        return word
    w = word[1:] if word.startswith("'") else word
    # Mark consonant y: initial y, or y after a vowel.
    chars = list(w)
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or chars[i - 1] in _VOWELS):
            chars[i] = "Y"
    w = "".join(chars)
    # Step 0: possessive endings.
    for suf in ("'s'", "'s", "'"):
        if w.endswith(suf):
            w = w[: -len(suf)]
            break
    # R1 and R2 are fixed once, before any suffix is removed.
    r1, r2 = _regions(w)
    w = _step1a(w)
    if w in _AFTER_1A:
        return w
    w = _step1b(w, r1)
    w = _step1c(w)
    w = _step2(w, r1)
    w = _step3(w, r1, r2)
    w = _step4(w, r2)
    w = _step5(w, r1, r2)
    return w.replace("Y", "y")
