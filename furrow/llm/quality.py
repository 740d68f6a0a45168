"""Quality rules for documents, as one pass of SQL functions.

Base rules count symbols, repeated lines and repeated word windows. The verdict on what passes
them compares two histograms of the document with those of ordinary prose in each language: how
its characters spread over classes, and how often it uses the language's most common words. The
measure is the Jensen-Shannon distance, 0 for equal and 1 for disjoint distributions. A document
is kept if it comes near enough to any language.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Most characters of prose: lower-case letters and white space.
COMMON_CHARACTERS = r"[\p{Ll}\x20\x09-\x0D]+"
#: Rarer classes of the first histogram: upper-case letters, digits and stops.
RARE_CLASSES = (r"\p{Lu}", r"\p{Nd}", r"[.,;:'\"()?-]")
#: Characters at the ends of a word that don't belong to it.
PUNCTUATION = ".,;:!?'\"()[]-–—…«»„“”‘’¡¿"


#: Columns that scoring adds.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance", "word_distance", "base_failed", "kept"]


@dataclass(frozen=True)
class Language:
    """Reference of one language: shares of the character classes, and of common words among all words.

    The classes are lower-case letters, white space, upper-case letters, digits, stops and all others.
    """

    characters: tuple[float, ...]
    words: dict[str, float]


#: Shares in running prose, rounded.
LANGUAGES = {
    "en": Language((0.785, 0.165, 0.025, 0.002, 0.022, 0.001),
                   {"the": 0.06, "of": 0.03, "and": 0.03, "to": 0.025, "in": 0.02, "is": 0.01, "that": 0.01, "it": 0.01, "was": 0.01, "for": 0.01}),
    "fr": Language((0.790, 0.160, 0.025, 0.002, 0.022, 0.001),
                   {"de": 0.05, "la": 0.03, "le": 0.03, "et": 0.025, "les": 0.02, "des": 0.02, "en": 0.015, "un": 0.015, "du": 0.01, "que": 0.01}),
    "de": Language((0.790, 0.150, 0.035, 0.002, 0.022, 0.001),
                   {"die": 0.035, "der": 0.035, "und": 0.03, "in": 0.02, "den": 0.01, "das": 0.01, "zu": 0.01, "mit": 0.01, "ist": 0.01, "nicht": 0.01}),
    "es": Language((0.785, 0.165, 0.025, 0.002, 0.022, 0.001),
                   {"de": 0.06, "la": 0.04, "que": 0.03, "el": 0.03, "en": 0.025, "y": 0.025, "los": 0.015, "se": 0.015, "del": 0.01, "las": 0.01}),
}


def _divergence(counts: str, total: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2) of counts, and what is left of their total, to fixed shares."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    rest = F.col(total) - F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    shares = F.transform(F.concat(counts, F.array(rest.cast("int"))), lambda n: n / F.greatest(total, F.lit(1)))
    parts = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _window_hashes(words: str, size: int = 3) -> Column:
    """Hash of every window of ``size`` words of an array column, in text order."""
    following = ", ".join(f"{words}[i + {k}]" for k in range(1, size))
    return F.expr(f"transform(slice({words}, 1, greatest(size({words}) - {size - 1}, 0)), (word, i) -> xxhash64(word, {following}))")


def _occurrences(words: list[str]) -> Column:
    """How often each of ``words`` is among the common words of a text."""
    return F.transform(F.array(*map(F.lit, words)), lambda word: F.size("_common") - F.size(F.array_remove("_common", word)))


def score_quality(documents: DataFrame, languages: dict[str, Language] | None = None, min_words: int = 50,
                  max_repeated: float = 0.5, max_character_distance: float = 0.2, max_word_distance: float = 0.26,
                  word_noise: float = 2.8) -> DataFrame:
    """Add counts, distances and verdict to every document.

    ``documents`` needs ``text``; all its columns are kept, and those added replace columns of
    the same name: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``character_distance``, ``word_distance``, ``base_failed`` and ``kept``.
    A null text has no words and fails the base rules, as any text under ``min_words`` does.
    Common words count in any case and next to punctuation. In a short text their shares vary by
    chance, so the square of the allowed word distance grows by ``word_noise`` divided by the
    number of words. Texts without any common word are still rejected from about 100 words on.
    """
    languages = languages or LANGUAGES
    text = F.coalesce("text", F.lit(""))
    step = documents.withColumn("_words", F.regexp_extract_all(text, F.lit(f"({WORD})"), 1))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    step = step.withColumn("_lines", lines).withColumn("_hashes", _window_hashes("_words"))
    # Most texts repeat no window. In the others a window repeats if a neighbour in hash order is
    # equal; its places are then put in order.
    step = step.withColumn("_windows", F.expr("""
        CASE WHEN size(array_distinct(_hashes)) = size(_hashes) THEN array()
             ELSE sort_array(transform(_hashes, (hash, i) -> struct(hash, i AS at))) END"""))
    step = step.withColumn("_places", F.expr("""
        sort_array(transform(filter(_windows, (x, i) -> coalesce(x.hash = get(_windows, i - 1).hash, false)
                                                        OR coalesce(x.hash = get(_windows, i + 1).hash, false)), x -> x.at))"""))
    covered = F.expr("""
        aggregate(_places, struct(0L AS n, -3 AS last), (a, p) -> struct(a.n + least(3, p - a.last) AS n, p AS last), a -> a.n)""")
    common = sorted({w for language in languages.values() for w in language.words})
    # Without its common characters a text is short, so the other classes are counted in little time.
    step = step.withColumns({"_rare": F.regexp_replace(text, COMMON_CHARACTERS, ""), "_characters": F.char_length(text),
                             "_in_words": F.char_length(F.array_join("_words", ""))})
    classes = [F.col("_in_words") - F.char_length("_rare"), F.col("_characters") - F.col("_in_words"),
               *(F.regexp_count("_rare", F.lit(p)) for p in RARE_CLASSES)]
    step = step.select(
        *(c for c in documents.columns if c not in MEASURES),
        F.size("_words").cast("long").alias("n_words"),
        F.col("_in_words").cast("long").alias("word_chars"),
        F.regexp_count("_rare", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        "_characters",
        F.array(*classes).alias("_classes"),
        F.filter(F.transform("_words", lambda w: F.lower(F.btrim(w, F.lit(PUNCTUATION)))), lambda w: w.isin(common)).alias("_common"))
    step = step.withColumns({f"_words_{name}": _occurrences(list(language.words)) for name, language in languages.items()})
    characters = F.least(*(_divergence("_classes", "_characters", list(x.characters)) for x in languages.values()))
    words = F.least(*(_divergence(f"_words_{name}", "n_words", [*x.words.values(), 1 - sum(x.words.values())])
                      for name, x in languages.items()))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    step = step.withColumns({"character_distance": characters, "word_distance": words, "base_failed": failed})
    kept = ~F.col("base_failed") & (F.col("character_distance") <= max_character_distance) \
        & (F.col("word_distance") <= F.sqrt(max_word_distance ** 2 + word_noise / F.greatest("n_words", F.lit(1))))
    # Unfolding one row keeps later filters on the measures from computing them a second time.
    return step.select(*(c for c in documents.columns if c not in MEASURES),
                       F.inline(F.array(F.struct(*MEASURES[:-1], kept.alias("kept")))))
