"""Document fingerprints from the words that follow common words.

Running text is full of articles, prepositions and auxiliary verbs; menus, tables and link lists are not.  A *spot* is such a common
word with the chain of the next two content words.  The set of a document's spots is its
fingerprint: it hardly changes when the layout or a few sentences do.
Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common words that start a spot: English, French, German, Spanish.
COMMON_WORDS = (
    "the a an of to in is was and be that on for with by "
    "le la les un une des du de et est dans que pour "
    "der die das ein eine und ist den von zu im mit "
    "el los las del en y es por con una"
).split()


# Thai and Lao; Burmese; Khmer; kana; Chinese characters.  These are written without spaces between words.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _plain(text: Column) -> Column:
    """Lower-case text with one space for whatever is not a letter, mark or digit; characters of unspaced scripts stand as words."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    return F.regexp_replace(spaced, r" *+[^\p{L}\p{M}\p{N} ]++[^\p{L}\p{M}\p{N}]*+|  ++", " ")


def spots(text: Column) -> Column:
    """Each common word with the next two content words, as array<string> in text order.

    Where no common word stands, as in tables, every four words in a row are a spot.  A text with neither is one
    spot as a whole; null and texts without letters or digits have none.
    """
    common = "|".join(sorted(set(COMMON_WORDS), key=len, reverse=True))
    longest = max(map(len, COMMON_WORDS))
    words = F.concat(F.lit(" "), _plain(text), F.lit(" "))
    # "... of the south to carolina" becomes "... the~south to~carolina".
    marked = F.regexp_replace(words, rf"(?: (?=[^ ]{{1,{longest}}} )({common})(?= ))++ ", " $1~")
    found = F.regexp_extract_all(marked, F.lit(
        r" (?=([^ ~]++~[^ ]++(?: [^ ]++)?+|[^ ~]++ [^ ~]++ [^ ~]++ [^ ~]++ ))"), 1)
    whole = F.filter(F.array(F.trim(_plain(text))), lambda t: t != "")
    return F.transform(F.array(found), lambda some: F.when(F.size(some) > 0, some).otherwise(whole))[0]


def spot_set(text: Column) -> Column:
    """The fingerprint of a text: sorted distinct 32-bit hashes of its spots."""
    return F.array_sort(F.array_distinct(F.transform(spots(text), lambda s: F.hash(s))))


def fingerprint(spot_set: Column) -> Column:
    """A spot set as a string; equal texts have equal strings."""
    return F.array_join(spot_set, " ")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two spot sets, 0 where it is below ``least``.

    Sets whose lengths alone keep them below ``least`` are not intersected.  Two empty sets are equal.
    """
    short, long = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    exact = common / (short + long - common)
    return F.when(long == 0, 1.0).when(short < least * long, 0.0).otherwise(F.when(exact >= least, exact).otherwise(0.0))
