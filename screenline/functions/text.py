"""Native column expressions over titles, names and times.

All of these are plain ``Column`` builders: they stay inside whole-stage code generation
(or interpreted higher-order functions) and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenline.functions.util import col_of

# Format ladder on a lower-cased title: first contained token wins.
TITLE_FORMATS = [("imax", "IMAX"), ("4dx", "4DX"), ("3d", "3D"), ("2d", "2D")]

# Language ladder on a lower-cased title: (tokens, label), first hit wins.
TITLE_LANGUAGES = [
    (["dub"], "dubbing"),
    (["napisy", "sub"], "napisy"),
    (["lektor"], "lektor"),
    (["original", "oryginał"], "original"),
]

# Format ladder on the lower-cased, comma-joined API attribute list; else 2D.
ATTRIBUTE_FORMATS = [("imax", "IMAX"), ("4dx", "4DX"), ("screenx", "ScreenX"), ("3d", "3D"),
                     ("dolby", "Dolby Atmos")]

# Cinema chains tested in this order against the venue name (case-sensitive); else Inne.
CHAINS = ["Multikino", "Cinema City", "Helios"]
OTHER_CHAIN = "Inne"

# Polish letters folded to ASCII for city slugs.
POLISH_LETTERS = "ąćęłńóśźż"
ASCII_LETTERS = "acelnoszz"


def strip_ws(c) -> Column:
    """Trim Unicode white space (tabs included) at both ends, as Python's ``str.strip``."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    """Null for null or empty strings, else the value."""
    c = col_of(c)
    return F.when(c != "", c)


def ladder(text: Column, rules: Sequence[tuple[Sequence[str] | str, str]], default=None) -> Column:
    """First-hit substring ladder: the label of the first rule whose token ``text`` contains."""
    expr = None
    for tokens, label in rules:
        if isinstance(tokens, str):
            tokens = [tokens]
        cond = None
        for tok in tokens:
            hit = text.contains(tok)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if default is not None:
        return expr.otherwise(F.lit(default))
    return expr


def title_format(title) -> Column:
    """IMAX, 4DX, 3D or 2D by the first token the lower-cased title contains, else null."""
    return ladder(F.lower(col_of(title)), TITLE_FORMATS)


def title_language(title) -> Column:
    """dubbing, napisy, lektor or original by the first-hit ladder on the title, else null."""
    return ladder(F.lower(col_of(title)), TITLE_LANGUAGES)


def attribute_format(attributes) -> Column:
    """Screen format from an API attribute array; 2D when nothing matches or the list is empty."""
    joined = F.lower(F.concat_ws(",", col_of(attributes)))
    return ladder(joined, ATTRIBUTE_FORMATS, default="2D")


def attribute_language(attributes, title) -> Column:
    """dubbing, napisy (attributes or title), lektor, original (attributes only), else ''."""
    a = F.lower(F.concat_ws(",", col_of(attributes)))
    t = F.lower(F.coalesce(col_of(title), F.lit("")))

    def either(*toks):
        return F.exists(F.array(*[F.lit(x) for x in toks]), lambda w: a.contains(w) | t.contains(w))

    return (F.when(either("dubbed", "dubbing"), F.lit("dubbing"))
            .when(either("subbed", "napisy"), F.lit("napisy"))
            .when(a.contains("lektor"), F.lit("lektor"))
            .when(a.contains("original"), F.lit("original"))
            .otherwise(F.lit("")))


def classify_chain(name, ignore_case: bool = False) -> Column:
    """Multikino, Cinema City or Helios by the first contained (case-sensitive by default); else Inne."""
    name = F.lower(col_of(name)) if ignore_case else col_of(name)
    expr = None
    for chain in CHAINS:
        cond = F.coalesce(name.contains(chain.lower() if ignore_case else chain), F.lit(False))
        expr = F.when(cond, F.lit(chain)) if expr is None else expr.when(cond, F.lit(chain))
    return expr.otherwise(F.lit(OTHER_CHAIN))


def first_time(text) -> Column:
    """The first ``dd:dd`` in the text, null when there is none."""
    return blank_to_null(F.regexp_extract(col_of(text), r"(\d{2}:\d{2})", 1))


def first_short_time(text) -> Column:
    """The first ``d:dd`` or ``dd:dd`` in the text, zero-padded to five characters."""
    found = blank_to_null(F.regexp_extract(col_of(text), r"(\d{1,2}:\d{2})", 1))
    return F.lpad(found, 5, "0")


def extract_times(text) -> Column:
    """Every word-bounded ``H:MM``/``HH:MM`` (hours up to 29, minutes up to 59), padded to five.

    Word boundaries follow Unicode, so a time glued to a letter such as ``ż9:30`` is not one.
    """
    found = F.regexp_extract_all(col_of(text), F.lit(r"(?U)\b([0-2]?[0-9]:[0-5][0-9])\b"), 1)
    return F.transform(found, lambda t: F.lpad(t, 5, "0"))


def canonical_title(title) -> Column:
    """Strip one trailing format token, then one trailing (language) tag, then trim."""
    t = F.regexp_replace(col_of(title), r"(?iU)\s+(2D|3D|4DX|IMAX)\s*$", "")
    t = F.regexp_replace(t, r"(?iU)\s*\((dubbing|napisy|lektor)\)\s*$", "")
    return strip_ws(t)


def leftmost_format(title) -> Column:
    """The leftmost whole-word 2D, 3D, 4DX or IMAX in the title, upper-cased; else null."""
    return F.upper(blank_to_null(F.regexp_extract(col_of(title), r"(?iU)\b(2D|3D|4DX|IMAX)\b", 1)))


def city_slug(city) -> Column:
    """Trimmed, lower-cased city with Polish letters folded to ASCII and spaces as hyphens."""
    return F.translate(F.lower(strip_ws(city)), POLISH_LETTERS + " ", ASCII_LETTERS + "-")


def padded_time(time) -> Column:
    """The time as written, with a leading zero before a one-digit hour."""
    return F.regexp_replace(col_of(time), "^([0-9]):", "0$1:")


def film_of(title) -> Column:
    """A film's name across feeds: the canonical title in lower case, null if nothing is left."""
    return blank_to_null(F.lower(canonical_title(title)))


def title_case_words(text: Column) -> Column:
    """Python-style title case of space-separated words (``initcap``)."""
    return F.initcap(text)


def title_case_hyphen_parts(text: Column) -> Column:
    """Title-case each hyphen-separated part, keeping the hyphens: nowy-targ -> Nowy-Targ."""
    return F.array_join(F.transform(F.split(text, "-"), lambda p: F.initcap(p)), "-")


def venue_name_from_slug(city, slug, brand: str = "Helios", prefix: str = "kino-helios") -> Column:
    """Brand, title-cased city and the title-cased slug remainder (omitted when empty)."""
    rest = F.regexp_replace(col_of(slug), "^" + prefix, "")
    rest = F.regexp_replace(rest, "^-", "")
    rest = F.initcap(F.translate(rest, "-", " "))
    city_words = F.initcap(F.translate(col_of(city), "-", " "))
    return F.concat_ws(" ", F.lit(brand), city_words, F.when(rest != "", rest))


def repertoire_venue_name(city, slug, brand: str = "Helios") -> Column:
    """Venue name used for repertoire pages; a blue-city slug has its own fixed name."""
    return (F.when(F.coalesce(col_of(slug).contains("blue-city"), F.lit(False)), F.lit(f"{brand} Blue City"))
            .otherwise(F.concat_ws(" ", F.lit(brand), title_case_hyphen_parts(col_of(city)))))


def venue_url(base: str, href) -> Column:
    """Site base plus the raw href, no slash added or removed; the base alone when absent."""
    return F.concat(F.lit(base), F.coalesce(col_of(href), F.lit("")))


def split_info(info) -> tuple[Column, Column]:
    """(year, genre): parts 1 and 3 of the pipe-separated info line, each stripped."""
    parts = F.transform(F.split(col_of(info), r"\|"), lambda p: strip_ws(p))
    return F.get(parts, 0), F.get(parts, 2)


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """Whether ``text`` contains any of ``words`` (exact, case-sensitive)."""
    return F.exists(F.array(*[F.lit(w) for w in words]), lambda w: text.contains(w))
