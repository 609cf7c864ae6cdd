"""Text clean-up expressions for cities, statuses, payment methods and flags."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence
from itertools import chain
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridefold.schemas import CITY_ALIASES, FALSE_WORDS, TRUE_WORDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standardize_city(c: Column | str, aliases: dict[str, str] = CITY_ALIASES) -> Column:
    """Exact, case-sensitive, untrimmed alias lookup; misses and NULL pass through.

    The literal map is constant-folded by Catalyst, so the lookup costs one hash
    probe per row.
    """
    c = _col(c)
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(aliases.items())])
    return F.coalesce(F.try_element_at(lookup, c), c)


def normalize_status(c: Column | str) -> Column:
    """Strip leading/trailing U+0020 spaces only, then upper-case.

    ``trim`` removes only the ASCII space, so a tab prefix or a no-break space
    suffix survives and stays a distinct status, as the reports expect.
    """
    return F.upper(F.trim(_col(c)))


def normalize_payment(c: Column | str) -> Column:
    """Strip U+0020 spaces, lower-case, upper-case the first letter of each
    space-separated word (``UPI`` -> ``Upi``, ``e-wallet`` -> ``E-wallet``)."""
    return F.initcap(F.trim(_col(c)))


# Lower-case Latin letters with accents, and the letters without.
_ACCENTED = [c for c in map(chr, range(0xC0, 0x1F00)) if unicodedata.normalize("NFD", c)[0] in ascii_lowercase]
_PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def letters_only(c: Column | str) -> Column:
    """The letters of a text in lower case, Latin ones without accents."""
    return F.translate(F.regexp_replace(F.lower(_col(c)), r"[^\p{L}]", ""), "".join(_ACCENTED), _PLAIN)


def conform(c: Column | str, spellings: Mapping[str, Sequence[str]], compared: Column | None = None) -> Column:
    """The name whose own or other spelling has the same letters as the text; other text and NULL stay.

    ``compared`` is the part of the text to compare, by default all of it.
    """
    names = {re.sub("[^a-z]", "", s.lower()): name for name, others in spellings.items() for s in (name, *others)}
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(names.items())])
    return F.coalesce(F.try_element_at(lookup, letters_only(c if compared is None else compared)), _col(c))


def parse_flag(c: Column | str) -> Column:
    """Boolean from flag text: true/t/yes/y/1 and false/f/no/n/0, any case,
    surrounding white space ignored; anything else (``maybe``, ``N/A``, empty,
    NULL) is NULL rather than an error."""
    word = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return (
        F.when(word.isin(*TRUE_WORDS), F.lit(True))
        .when(word.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
