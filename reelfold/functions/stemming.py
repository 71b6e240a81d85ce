"""Stop word removal and stemming for English and Russian tokens.

The suffix tables come from M. F. Porter, "An algorithm for suffix stripping" (1980), and from
the Snowball project's Russian stemming algorithm.
"""

import re

# The English stop words that search servers use by default.
ENGLISH_STOP_WORDS = frozenset(
    """a an and are as at be but by for if in into is it no not of on or such that the their then
    there these they this to was will with""".split()
)

# Snowball's Russian stop words, most frequent first.
RUSSIAN_STOP_WORDS = frozenset(
    """и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по только ее
    мне было вот от меня еще нет о из ему теперь когда даже ну вдруг ли если уже или ни быть был
    него до вас нибудь опять уж вам сказал ведь там потом себя ничего ей может они тут где есть
    надо ней для мы тебя их чем была сам чтоб без будто человек чего раз тоже себе под жизнь будет
    ж тогда кто этот говорил того потому этого какой совсем ним здесь этом один почти мой тем чтобы
    нее кажется сейчас были куда зачем сказать всех никогда сегодня можно при наконец два об другой
    хоть после над больше тот через эти нас про всего них какая много разве сказала три эту моя
    впрочем хорошо свою этой перед иногда лучше чуть том нельзя такой им более всегда конечно всю
    между""".split()
)


def _parse_suffix_rules(table: str) -> dict[str, str]:
    return dict(rule.partition(">")[::2] for rule in table.split())


# Porter's steps 1a, 2, 3 and 4, as suffix>replacement. A suffix with no replacement is removed.
_PLURAL_RULES = _parse_suffix_rules("sses>ss ies>i ss>ss s")
_DOUBLE_SUFFIX_RULES = _parse_suffix_rules(
    """ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e
    ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al
    iviti>ive biliti>ble"""
)
_OUTER_SUFFIX_RULES = _parse_suffix_rules(
    "icate>ic ative alize>al iciti>ic ical>ic ful ness"
)
_FINAL_SUFFIX_RULES = _parse_suffix_rules(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize"
)

# Snowball's classes of Russian endings. Those with the lookbehind (?<=[ая]) must follow а or я.
_GERUND = "(?<=[ая])(в|вши|вшись)|ив|ивши|ившись|ыв|ывши|ывшись"
_REFLEXIVE = "ся|сь"
_ADJECTIVE = "ее|ие|ые|ое|ими|ыми|ей|ий|ый|ой|ем|им|ым|ом|его|ого|ему|ому|их|ых|ую|юю|ая|яя|ою|ею"
_PARTICIPLE = "(?<=[ая])(ем|нн|вш|ющ|щ)|ивш|ывш|ующ"
_VERB = (
    "(?<=[ая])(ла|на|ете|йте|ли|й|л|ем|н|ло|но|ет|ют|ны|ть|ешь|нно)|ила|ыла|ена|ейте|уйте|ите|"
    "или|ыли|ей|уй|ил|ыл|им|ым|ен|ило|ыло|ено|ят|ует|уют|ит|ыт|ены|ить|ыть|ишь|ую|ю"
)
_NOUN = (
    "а|ев|ов|ие|ье|е|иями|ями|ами|еи|ии|и|ией|ей|ой|ий|й|иям|ям|ием|ем|ам|ом|о|у|ах|иях|ях|ы|ь|"
    "ию|ью|ю|ия|ья|я"
)
_RUSSIAN_VOWELS = "аеиоуыэюя"


def search_term(token: str, possessive_first: bool = False) -> str | None:
    """Return the index term for `token`, or None for a stop word.

    The index strips possessives after stemming, so "Ocean's" becomes "ocean'". With
    `possessive_first` it becomes "ocean".
    """
    word = token.lower()
    if possessive_first:
        word = _strip_possessive(word)
    if word in ENGLISH_STOP_WORDS:
        return None
    word = _strip_possessive(english_stem(word))
    return None if word in RUSSIAN_STOP_WORDS else russian_stem(word)


def english_stem(word: str) -> str:
    """Return the Porter stem of a lowercase word. Words of one or two letters are unchanged."""
    if len(word) <= 2 or not "a" <= word[-1] <= "z":
        return word
    word = _strip_tense(_apply_suffix_rules(word, _PLURAL_RULES, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _apply_suffix_rules(word, _DOUBLE_SUFFIX_RULES, 1)
    word = _apply_suffix_rules(word, _OUTER_SUFFIX_RULES, 1)
    word = _apply_suffix_rules(word, _FINAL_SUFFIX_RULES, 2)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def russian_stem(word: str) -> str:
    """Return the Snowball stem of a lowercase word.

    Endings are only removed from the RV region, which follows the first vowel.
    """
    word = word.replace("ё", "е")
    first_vowel = re.search(f"[{_RUSSIAN_VOWELS}]", word)
    if not first_vowel:
        return word
    prefix = word[: first_vowel.end()]
    rv = word[first_vowel.end() :]
    stem = _strip_ending(rv, _GERUND)
    if stem == rv:
        stem = _strip_ending(
            _strip_ending(rv, _REFLEXIVE),
            f"({_PARTICIPLE})?({_ADJECTIVE})",
            _VERB,
            _NOUN,
        )
    stem = stem.removesuffix("и")
    without_derivational = _strip_ending(stem, "ост|ость")
    if (
        len(
            re.findall(
                f"[{_RUSSIAN_VOWELS}][^{_RUSSIAN_VOWELS}]",
                prefix + without_derivational,
            )
        )
        >= 2
    ):
        stem = without_derivational
    return prefix + _strip_ending(stem, "((?<=н)н)?(ейш|ейше)", "(?<=н)н", "ь")


def _strip_possessive(word: str) -> str:
    return word[:-2] if word.endswith(("'s", "’s")) else word


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to `v` and any other character to `c`. Y is a vowel after a consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(stem: str) -> int:
    return _consonant_vowel_pattern(stem).count("vc")


def _is_short(stem: str) -> bool:
    return (
        _measure(stem) == 1
        and _consonant_vowel_pattern(stem).endswith("cvc")
        and stem[-1] not in "wxy"
    )


def _apply_suffix_rules(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Apply the longest matching suffix rule if the stem's measure is at least `min_measure`."""
    suffix = max(filter(word.endswith, rules), key=len, default=None)
    if suffix is None:
        return word
    stem = word.removesuffix(suffix)
    if _measure(stem) < min_measure or (
        suffix == "ion" and not stem.endswith(("s", "t"))
    ):
        return word
    return stem + rules[suffix]


def _strip_tense(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) > 0 else word
    stem = _strip_ending(word, "ed|ing")
    if stem == word or "v" not in _consonant_vowel_pattern(stem):
        return word
    if stem.endswith(("at", "bl", "iz")) or _is_short(stem):
        return stem + "e"
    has_double_consonant = stem.endswith(stem[-1] * 2) and _consonant_vowel_pattern(
        stem
    ).endswith("c")
    return stem[:-1] if has_double_consonant and stem[-1] not in "lsz" else stem


def _strip_ending(text: str, *patterns: str) -> str:
    """Remove the longest ending matched by the first pattern that matches."""
    for pattern in patterns:
        if match := re.search(f"({pattern})$", text):
            return text[: match.start()]
    return text
