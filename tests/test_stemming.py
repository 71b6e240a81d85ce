import pytest

from reelfold.functions.analysis import terms
from reelfold.functions.stemming import english_stem, russian_stem, search_term
from tests.made_up import make_dataframe

# Words from Porter's paper, with their stems after all five steps.
ENGLISH_STEM_CASES = """caresses>caress ponies>poni ties>ti caress>caress cats>cat feed>feed agreed>agre
    plastered>plaster bled>bled motoring>motor sing>sing conflated>conflat troubled>troubl
    sized>size hopping>hop tanned>tan falling>fall hissing>hiss fizzed>fizz failing>fail
    filing>file happy>happi sky>sky relational>relat conditional>condit rational>ration
    valenci>valenc digitizer>digit conformabli>conform radicalli>radic differentli>differ
    vileli>vile analogousli>analog vietnamization>vietnam predication>predic operator>oper
    feudalism>feudal decisiveness>decis hopefulness>hope callousness>callous formaliti>formal
    sensitiviti>sensit sensibiliti>sensibl triplicate>triplic formative>form formalize>formal
    electriciti>electr electrical>electr goodness>good revival>reviv allowance>allow
    inference>infer airliner>airlin gyroscopic>gyroscop adjustable>adjust defensible>defens
    irritant>irrit replacement>replac adjustment>adjust dependent>depend adoption>adopt
    homologou>homolog communism>commun activate>activ angulariti>angular effective>effect
    bowdlerize>bowdler probate>probat rate>rate cease>ceas controll>control roll>roll
    generalizations>gener oscillators>oscil syzygy>syzygi toy>toi as>as"""

# Words covering every suffix class, with their Snowball stems.
RUSSIAN_STEM_CASES = """вагона>вагон вагоны>вагон важная>важн важнейшие>важн важнейшими>важн важности>важност
    важностью>важност важничал>важнича вазах>ваз валандался>валанда валялась>валя валяются>валя
    вальсишку>вальсишк павлиньим>павлин павшая>павш падает>пада падению>паден падении>паден
    падут>падут падший>падш пакостей>пакост пакостно>пакостн пала>пал палках>палк пальто>пальт
    прочитав>прочита умывшись>ум длинный>длин вероятность>вероятн бегающий>бега звёздные>звездн"""


def pairs(cases: str) -> dict[str, str]:
    return dict(pair.split(">") for pair in cases.split())


@pytest.mark.parametrize(
    "stem, table",
    [(english_stem, ENGLISH_STEM_CASES), (russian_stem, RUSSIAN_STEM_CASES)],
    ids=["english", "russian"],
)
def test_known_stems(stem, table):
    assert {word: stem(word) for word in pairs(table)} == pairs(table)


def test_possessive_is_stripped_after_stemming_by_default():
    assert search_term("Ocean's") == "ocean'"
    assert search_term("Ocean’s", possessive_first=True) == "ocean"


def test_stop_words_are_matched_before_normalizing_letter_yo():
    assert [search_term(word) for word in ("THE", "Все", "всё")] == [None, None, "все"]


def test_terms_preserve_stop_word_positions_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    long_dotted_token = ".".join("a" * 20_000)
    expected = {
        "The U.S. stars, 2.0": [None, "u.", "star", "2.0"],
        None: [],
        "Войны и half_way--🎬": ["войн", None, "half_wai"],
        "cafés": ["cafe", "s"],
        long_dotted_token: [long_dotted_token],
    }
    texts_df = make_dataframe(
        spark, "text string", [(text,) for text in expected]
    ).coalesce(1)
    assert dict(texts_df.select("text", terms("text")).collect()) == expected
