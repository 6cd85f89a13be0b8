"""Column -> Column text rules for short posts.

Every function here is a pure Column expression, so it runs inside Spark's
whole-stage code generation (or, for the array lambdas, inside the JVM) and
works the same in batch and in Structured Streaming.

Java regular expressions treat ``\\w`` and ``\\s`` as ASCII-only, while the
cleaners these rules describe treat letters, digits and white space as
Unicode classes.  The character classes below spell the Unicode meaning out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode word character: letters, numbers and the underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
# Unicode white space, plus the four ASCII separators U+001C..U+001F that
# Python's str.split() also treats as white space.
SPACE_CHAR = r"[\p{IsWhite_Space}\x1C-\x1F]"
NON_SPACE_CHAR = r"[^\p{IsWhite_Space}\x1C-\x1F]"

# Link, mention and marker patterns of the social cleaner.
HTTP_RUN = "http" + NON_SPACE_CHAR + "+"
URL_RUN = r"https?://" + NON_SPACE_CHAR + r"+|www\." + NON_SPACE_CHAR + "+"
MENTION = r"@[A-Za-z0-9_]+"
RT_ANYWHERE = "RT"
RT_WHOLE_WORD = r"(?<![A-Za-z0-9_])RT(?![A-Za-z0-9_])"

# Markup patterns of the training cleaner.  (?d) makes '.' stop only at '\n'.
BRACKET_SPAN = r"(?d)\[.*?\]"
TAG_SPAN = r"(?d)<.*?>+"
ASCII_PUNCT = r"\p{Punct}"
# Tried at the start of a run only, so a long run without a digit is read once.
DIGIT_WORD = rf"(?<!{WORD_CHAR})[\p{{L}}\p{{N}}_&&[^\p{{Nd}}]]*+\p{{Nd}}{WORD_CHAR}*+"
# Emoji ranges removed by the training cleaner: the union of the six ranges
# U+1F600-1F64F, U+1F300-1F5FF, U+1F680-1F6FF, U+1F1E0-1F1FF,
# U+2702-27B0 and U+24C2-1F251 (the last also covers CJK and Hangul).
EMOJI_RUN = r"[\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{24C2}-\x{1F251}]+"

# The 32 ASCII punctuation marks minus the apostrophe, plus tab and line
# feed: the separators of the word-index tokenizer.
INDEX_SEPARATORS = "[!\"#$%&()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~\t\n]"

# English clitics split off as their own tokens by the stemming cleaner.  The
# first letter is looked at before anything else, as few places have one.
CLITIC_SPLIT = r"(?i)(?=['n])(?<=[^'\p{IsWhite_Space}])(n't|'s|'re|'ve|'ll|'d|'m)(?=[^\p{L}\p{N}\p{IsWhite_Space}]*(?:\p{IsWhite_Space}|$))"

# Tokens of treebank_tokens.  A word goes on until a mark, a clitic, the last
# period of a sentence or a closing apostrophe begins; a character that starts
# none of these is a token of its own.
OPENING_QUOTE = r'(?<![^\p{IsWhite_Space}(\[{<])"'
_MARK = r"\.{3}|--|``|''"
_CLITIC = r"(?i:n't|'(?:s|m|d|ll|re|ve))(?![\p{L}\p{N}_])"
_FUSED = (r"(?<![\p{L}\p{N}_'])(?i:(?:can(?=not)|gim(?=me)|gon(?=na)|got(?=ta)|lem(?=me)|wan(?=na)"
          r"|d(?='ye)|more(?='n)|'t(?=is|was))(?='?(?:not|me|na|ta|ye|n|is|was)(?![\p{L}\p{N}_])))")
_WORD_END = rf"{_MARK}|{_CLITIC}|\.[\])}}>']*(?:\p{{IsWhite_Space}}+\p{{Lu}}|\p{{IsWhite_Space}}*$)|'(?:\p{{IsWhite_Space}}|$)"
_IN_WORD = r"[^\p{IsWhite_Space}\x1C-\x1F;@#$%&?!()\[\]{}<>,:]|[,:](?=\p{Nd})"
WORD_TOKEN = rf"{_MARK}|{_CLITIC}|{_FUSED}|(?:(?!{_WORD_END})(?:{_IN_WORD}))++|{NON_SPACE_CHAR}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_http(c: Column | str) -> Column:
    """Delete 'http' and the run of non-white-space characters after it."""
    return F.regexp_replace(_col(c), HTTP_RUN, "")


def strip_urls(c: Column | str) -> Column:
    """Delete http://, https:// and www. links."""
    return F.regexp_replace(_col(c), URL_RUN, "")


def strip_mentions(c: Column | str) -> Column:
    """Delete '@name' (ASCII name characters), even inside an e-mail address."""
    return F.regexp_replace(_col(c), MENTION, "")


def strip_markers(c: Column | str, whole_word_rt: bool = False) -> Column:
    """Delete every '#', then 'RT', then every ':'.

    By default 'RT' is deleted wherever it occurs, so 'ALERT' becomes 'ALE';
    ``whole_word_rt`` deletes it only when no ASCII word character touches it.
    """
    rt = RT_WHOLE_WORD if whole_word_rt else RT_ANYWHERE
    out = F.regexp_replace(_col(c), "#", "")
    out = F.regexp_replace(out, rt, "")
    return F.regexp_replace(out, ":", "")


def strip_digits(c: Column | str) -> Column:
    """Delete runs of decimal digits of any script."""
    return F.regexp_replace(_col(c), r"\p{Nd}+", "")


def strip_digit_words(c: Column | str) -> Column:
    """Delete every maximal run of word characters that holds a decimal digit."""
    return F.regexp_replace(_col(c), DIGIT_WORD, "")


def strip_bracketed(c: Column | str) -> Column:
    """Delete the shortest '[...]' spans that do not cross a line feed."""
    return F.regexp_replace(_col(c), BRACKET_SPAN, "")


def strip_html(c: Column | str) -> Column:
    """Delete tags (shortest '<...>' within a line, with any '>' right after)."""
    return F.regexp_replace(_col(c), TAG_SPAN, "")


def strip_punctuation(c: Column | str) -> Column:
    """Delete each of the 32 ASCII punctuation marks."""
    return F.regexp_replace(_col(c), ASCII_PUNCT, "")


def strip_newlines(c: Column | str) -> Column:
    """Delete line feeds, gluing the words on either side."""
    return F.regexp_replace(_col(c), "\n", "")


def strip_emoji(c: Column | str) -> Column:
    """Delete runs of code points in the emoji ranges (CJK and Hangul too)."""
    return F.regexp_replace(_col(c), EMOJI_RUN, "")


def clean_social(c: Column | str, whole_word_rt: bool = False) -> Column:
    """Stream cleaner: links, then mentions, then '#', 'RT' and ':'.

    Case, spacing, line breaks and everything else are kept; NULL stays NULL.
    """
    return strip_markers(strip_mentions(strip_http(c)), whole_word_rt)


def clean_markup(c: Column | str) -> Column:
    """Training cleaner: lower-case, then brackets, links, tags, punctuation,
    line feeds, digit words and emoji, each deleted with nothing put back."""
    out = F.lower(_col(c))
    for step in (strip_bracketed, strip_urls, strip_html, strip_punctuation,
                 strip_newlines, strip_digit_words, strip_emoji):
        out = step(out)
    return out


def word_count(c: Column | str) -> Column:
    """Pieces between single spaces, empty pieces included: spaces + 1."""
    return F.size(F.split(_col(c), " ", -1))


def regex_tokens(c: Column | str) -> Column:
    """Lower-case, split at every non-ASCII-word character, drop empties: the
    runs of ASCII word characters."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[a-z0-9_]+"), F.lit(0))


def whitespace_tokens(c: Column | str) -> Column:
    """Split on runs of Unicode white space; case and punctuation kept."""
    pieces = F.split(_col(c), r"\p{IsWhite_Space}+", -1)
    return F.filter(pieces, lambda t: t != "")


def index_tokens(c: Column | str) -> Column:
    """Word-index tokens: lower-case, punctuation (not the apostrophe), tab
    and line feed become spaces, split on spaces, drop empties."""
    spaced = F.regexp_replace(F.lower(_col(c)), INDEX_SEPARATORS, " ")
    return F.filter(F.split(spaced, " ", -1), lambda t: t != "")


def bag_terms(c: Column | str) -> Column:
    """Bag-of-words terms: runs of two or more Unicode word characters of the
    lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_CHAR + "{2,}"), 0)


def stem_input_tokens(c: Column | str, stop_words: list[str]) -> Column:
    """First half of the stemming cleaner, up to (not including) the stems.

    Delete 'http' runs and digit runs, split on white space with the English
    clitics split off, keep only letters and digits in each token, drop empty
    tokens and the (case-sensitive) stop words, then lower-case.
    """
    out = strip_digits(strip_http(c))
    out = F.regexp_replace(out, CLITIC_SPLIT, " $1")
    # One pass over the whole text costs less than one for each token, and most
    # characters are found in the plain ranges, before any Unicode class.
    out = F.regexp_replace(out, r"[^a-z A-Z0-9\p{L}\p{N}\p{IsWhite_Space}\x1C-\x1F]", "")
    tokens = F.split(out, SPACE_CHAR + "+", -1)
    dropped = sorted({"", *stop_words})
    kept = F.filter(tokens, lambda t: ~t.isin(dropped))
    return F.transform(kept, lambda t: F.lower(t))


def drop_empty_tokens(c: Column | str) -> Column:
    """Remove NULL and empty elements of a string array."""
    return F.array_remove(F.array_compact(_col(c)), "")


def join_tokens(c: Column | str) -> Column:
    """Join tokens with single spaces (after dropping empty ones)."""
    return F.array_join(drop_empty_tokens(c), " ")


def percent_decode(c: Column | str) -> Column:
    """Decode percent-escapes as UTF-8; keep the value when they are invalid.

    '+' is protected first so that only percent-escapes are decoded.
    """
    raw = _col(c)
    decoded = F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    # Bytes that are no UTF-8 are decoded to the replacement character.
    broken = decoded.contains("\ufffd") & ~raw.contains("\ufffd") & ~F.upper(raw).contains("%EF%BF%BD")
    return F.when(~broken, decoded).otherwise(raw)


def empty_to_null(c: Column | str) -> Column:
    """Exactly-empty strings become NULL; everything else is unchanged."""
    return F.nullif(_col(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is empty or only Unicode white space."""
    return _col(c).rlike(r"^\p{IsWhite_Space}*$")


def place_name(c: Column | str) -> Column:
    """A location as typed, brought to one form: lower case, without
    surrounding white space."""
    return F.lower(F.regexp_replace(_col(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))


def common_form(c: Column | str) -> Column:
    """A text without case, links and spacing, to tell whether two say the same."""
    return F.trim(F.regexp_replace(strip_http(F.lower(_col(c))), r"\p{IsWhite_Space}+", " "))


def trim_spaces(c: Column | str) -> Column:
    """Trim leading and trailing U+0020 spaces only."""
    return F.trim(_col(c))


def treebank_tokens(c: Column | str) -> Column:
    """Treebank-style word tokens (an approximation of the usual English word
    tokenizer): quotes, punctuation and brackets split off, a sentence-final
    period split off, clitics ('s, 'm, 'd, 'll, 're, 've, n't) and fused
    forms such as 'cannot' and 'gonna' split in two; inner hyphens, slashes
    and dots stay inside words."""
    opened = F.regexp_replace(_col(c), OPENING_QUOTE, "``")
    return F.regexp_extract_all(F.replace(opened, F.lit('"'), F.lit("''")), F.lit(WORD_TOKEN), 0)
