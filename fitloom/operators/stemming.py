"""The Porter stemming algorithm (1980) as a chain of Spark expressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.runtime.frames import quoted

# Conditions on the word with its suffix removed. A "y" that acts as a consonant is encoded as "Y" during stemming.
_CONTAINS_VOWEL = "_base RLIKE '[aeiouy]'"
_MEASURE_1 = "_base RLIKE '[aeiouy][^aeiouy]'"
_MEASURE_2 = "_base RLIKE '[aeiouy][^aeiouy].*[aeiouy][^aeiouy]'"
_ENDS_CVC = "_base RLIKE '[^aeiouy][aeiouy][^aeiouywxY]$'"

# The suffix rules of steps 1a, 2, 3 and 4, as published.
PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _build_suffix_step(rules: dict[str, str], condition: str) -> tuple[str, str]:
    when_clauses = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in rules.items())
    return (
        "|".join(rules),
        f"IF({condition}, _base || CASE _suffix {when_clauses} END, _stem)",
    )


_PAST_AND_PROGRESSIVE = f"""CASE
    WHEN _suffix = 'eed' THEN IF({_MEASURE_1}, _base || 'ee', _stem)
    WHEN NOT {_CONTAINS_VOWEL} THEN _stem
    WHEN _base RLIKE '(at|bl|iz)$' THEN _base || 'e'
    WHEN _base RLIKE r'(([^aeiouylsz])\\2|yY)$' THEN left(_base, length(_base) - 1)
    WHEN {_ENDS_CVC} AND NOT {_MEASURE_2} THEN _base || 'e'
    ELSE _base END"""

# Each step is a pair of candidate suffixes and the SQL that rewrites a matching word. The longest match is used.
_STEPS = (
    _build_suffix_step(PLURALS, "true"),
    ("eed|ed|ing", _PAST_AND_PROGRESSIVE),
    _build_suffix_step({"y": "i", "Y": "i"}, _CONTAINS_VOWEL),
    _build_suffix_step(DOUBLE_SUFFIXES, _MEASURE_1),
    _build_suffix_step(DERIVED_SUFFIXES, _MEASURE_1),
    _build_suffix_step(
        FINAL_SUFFIXES, f"{_MEASURE_2} AND (_suffix != 'ion' OR _base RLIKE '[st]$')"
    ),
    _build_suffix_step(
        {"e": ""}, f"{_MEASURE_2} OR ({_MEASURE_1} AND NOT {_ENDS_CVC})"
    ),
    _build_suffix_step({"l": ""}, f"{_MEASURE_2} AND _base LIKE '%l'"),
)


def with_stem(df: DataFrame, word: str, name: str = "stem") -> DataFrame:
    """Add a column of Porter stems. Only words of three or more letters, all a-z, are stemmed; others pass through."""
    word = quoted(word)
    initial_stem_sql = f"IF({word} RLIKE r'\\A[a-z]{{3,}}\\z', regexp_replace({word}, '(^|[aeiouy])y', '$1Y'), NULL)"
    df = df.withColumn("_stem", expr(initial_stem_sql))
    for suffixes, rewrite_sql in _STEPS:
        longest_first = sorted(suffixes.split("|"), key=len, reverse=True)
        when_clauses = " ".join(
            f"WHEN endswith(_stem, '{suffix}') THEN '{suffix}'"
            for suffix in longest_first
        )
        df = df.withColumn("_suffix", expr(f"CASE {when_clauses} END"))
        df = df.withColumn(
            "_base", expr("left(_stem, length(_stem) - length(_suffix))")
        )
        df = df.withColumn("_stem", expr(f"IF(_suffix IS NULL, _stem, {rewrite_sql})"))
    return df.withColumn(
        name, expr(f"coalesce(replace(_stem, 'Y', 'y'), {word})")
    ).drop("_stem", "_suffix", "_base")
