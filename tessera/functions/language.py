"""Language detection with built-in column expressions.

Chinese is told by its script.  For the other languages a function word of the
text counts two if it belongs to one language and one if several share it, and
each telling pattern found counts two.  The highest sum wins, and its share of
all sums is the confidence.

The words are counted by ``array_intersect`` with literal vocabularies: no
lambdas, so the work stays inside whole-stage code generation, and the text is
split once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words per language code (lower case).
FUNCTION_WORDS = {
    "en": ["the", "and", "of", "to", "in", "is", "for", "with", "on", "a", "an",
           "this", "that", "by", "from", "are", "as", "at", "or", "be"],
    "fr": ["le", "la", "les", "et", "des", "du", "de", "un", "une", "pour",
           "dans", "sur", "est", "avec", "au", "aux", "ce", "qui", "par", "en"],
    "de": ["der", "die", "das", "und", "ist", "mit", "von", "zu", "den", "dem",
           "ein", "eine", "für", "auf", "im", "nicht", "des", "sich", "auch", "wir"],
    "es": ["el", "los", "las", "y", "del", "con", "por", "para", "una", "es",
           "que", "se", "al", "sobre", "como", "más", "lo", "su", "sus", "entre"],
    "pt": ["o", "os", "as", "e", "do", "da", "dos", "das", "com", "para",
           "uma", "em", "não", "no", "na", "ao", "mais", "sobre", "pelo", "pela"],
    "it": ["il", "gli", "della", "delle", "dei", "di", "che", "con", "per",
           "una", "sono", "nel", "nella", "alla", "questo", "anche", "tra", "non", "ed", "lo"],
}

# Function words of further languages, and words that the languages above share.
MORE_FUNCTION_WORDS = {
    "fr": ["que", "sont", "plus", "ou"], "es": ["la", "en", "un", "de", "e"],
    "pt": ["a", "de", "um", "que", "se"], "it": ["la", "le", "un", "e", "in", "su", "i", "del", "da"],
    "yo": ["ati", "àti", "awon", "àwọn", "ti", "ni", "fun", "pelu", "ninu", "lati", "je", "naa", "tabi", "si", "ki"],
    "tl": ["ang", "ng", "mga", "sa", "at", "ito", "ay", "na", "si", "hindi", "isang", "nang", "kung", "ba", "para"],
    "sw": ["na", "ya", "wa", "kwa", "ni", "za", "katika", "la", "cha", "hii", "kuhusu", "pia", "au", "kama", "yake"],
    "xh": ["kunye", "ukuba", "kwaye", "kwi", "okanye", "ngoku", "apha", "ukuze", "ezi", "kuba", "yonke", "nje", "le"],
    "zu": ["futhi", "ukuthi", "ngoba", "noma", "kanye", "kanti", "lapha", "ukuze", "lezi", "kodwa", "yonke", "nje", "le"],
}

# Letters and beginnings of words that hardly occur in the other languages.
TELLING_PATTERNS = {
    "fr": r"(?<!\p{L})(?:l|d|qu|n)['’]\p{L}|(?:eux|ées?|ques)(?!\p{L})", "de": r"ß|(?:ung|ungen|keit|sch)(?!\p{L})",
    "es": r"[ñ¿¡]|(?:ción|ciones|dad|dades)(?!\p{L})", "pt": r"[ãõ]|(?:dade|dades|agem)(?!\p{L})",
    "it": r"(?:zione|zioni|tà|ità|ggi)(?!\p{L})", "yo": r"[ẹọṣ]",
    "xh": r"(?<!\p{L})(?:uku|isi|izi|ama|aba|umn|umb|ulw|kwe|nge|ngo)\p{L}",
    "zu": r"(?<!\p{L})(?:uku|isi|izi|ama|aba|umn|umb|ulw|kwe|nge|ngo)\p{L}",
}


def with_detected_language(df: DataFrame, text_col: str, language_col: str = "detected_language",
                           confidence_col: str = "detected_language_confidence") -> DataFrame:
    """Add the language that ``text_col`` is written in, judged from the text alone, and how sure that is.

    Of languages with equal evidence the one listed first wins.  Both are null
    without any evidence.
    """
    words = {code: FUNCTION_WORDS.get(code, []) + MORE_FUNCTION_WORDS.get(code, [])
             for code in FUNCTION_WORDS | MORE_FUNCTION_WORDS}
    listed = [w for table in words.values() for w in table]
    text = F.col("__lowered")
    scores = []
    for code, table in words.items():
        own = [w for w in table if listed.count(w) == 1]
        score = sum(F.size(F.array_intersect("__tokens", F.array(*map(F.lit, group)))) for group in (table, own))
        if code in TELLING_PATTERNS:
            score = score + F.least(F.regexp_count(text, F.lit(TELLING_PATTERNS[code])), F.lit(5)) * 2
        scores.append(score)
    out = df.withColumn("__lowered", F.lower(F.coalesce(F.col(text_col), F.lit(""))))
    out = out.withColumn("__tokens", F.split("__lowered", r"[^\p{L}]+")).withColumn("__scores", F.array(*scores))
    best = F.array_max("__scores")
    code = F.element_at(F.array(*map(F.lit, words)), F.array_position(F.col("__scores"), best).cast("int"))
    chinese = F.regexp_count(text, F.lit(r"\p{IsHan}")) > F.regexp_count(text, F.lit(r"[\p{L}&&[^\p{IsHan}]]+"))
    total = sum(F.col("__scores")[k] for k in range(len(words)))
    return out.withColumns({language_col: F.when(chinese, "zh").when(best > 0, code),
                            confidence_col: F.when(chinese, 1.0).when(best > 0, best / total)}).drop(
        "__lowered", "__tokens", "__scores")
