import itertools
import random

from segue.functions import text
from segue.functions.stemming import stem
from segue.jobs.titles import stem_vocabulary
from tests.support import (
    assert_tables_equal,
    run_reference_query,
    make_df,
    playlist,
    write_data_dir,
)

# Words and their stems under the published English Snowball rules, grouped by the rule that they exercise.
STEM_CASES = """
    caresses:caress ponies:poni ties:tie cries:cri gas:gas this:this gaps:gap kiwis:kiwi focus:focus bass:bass
    mom's:mom mom’s:mom kids':kid dogs's':dog 'cause:caus ’s:’s 's:'s '90s:90s
    agreed:agre feed:feed bled:bled sing:sing hoping:hope hopping:hop filing:file falling:fall sized:size
    troubled:troubl luxuriated:luxuri running:run dancing:danc loved:love going:go snowing:snow added:ad
    cry:cri by:by say:say party:parti youth:youth enjoying:enjoy sayings:say
    relational:relat conditional:condit rational:ration digitizer:digit operator:oper feudalism:feudal
    hopefulness:hope decisiveness:decis sensibility:sensibl geology:geolog hopelessly:hopeless fluently:fluentli
    lovely:love formative:format demonstrative:demonstr electrical:electr goodness:good formalize:formal
    adjustment:adjust replacement:replac agreement:agreement adoption:adopt opinion:opinion dependent:depend
    probate:probat rate:rate cease:ceas controll:control roll:roll
    generously:generous generation:generat communism:communism community:communiti arsenal:arsenal
    skies:sky dying:die ugly:ugli only:onli news:news atlas:atlas innings:inning succeed:succeed
    songs!:songs! cafés:café 🎵ies:🎵ie 🎵🎵:🎵🎵 2019:2019
"""
ROOTS = "_ a y b ab by ay hop hopp lov gener commun arsen relat sens organ inn proc sk é 🎵 a🎵 ' ’ ee eel vocal"
SUFFIXES = """
    _ s 's ' ’s' sses ies ied us ss eed eedly ed edly ing ingly y at bl iz tional enci anci abli entli izer ization
    ational ation ator alism aliti alli fulness ousli ousness iveness iviti biliti bli logi ogi fulli lessli li cli
    ly alize icate iciti ical ful ness ative al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize
    sion tion ion e l ll w x
"""


def test_known_stems(spark):
    expected = dict(pair.split(":") for pair in STEM_CASES.split())
    words = make_df(spark, "word string", [(word,) for word in expected])
    assert dict(words.select("word", stem("word")).collect()) == expected


def test_stemmer_matches_reference_on_stacked_suffixes(spark, tmp_path):
    rng = random.Random(3)
    combinations = itertools.product(ROOTS.split(), SUFFIXES.split(), SUFFIXES.split())
    words = ["".join(parts).replace("_", "") for parts in combinations]
    words += [word + rng.choice(SUFFIXES.split()) for word in rng.sample(words, 20_000)]
    words += [
        "".join(rng.choices("aeiyybdlst'’ ", k=rng.randrange(1, 8)))
        for _ in range(20_000)
    ]
    corpus = [
        playlist(start, [], " ".join(words[start : start + 500]))
        for start in range(0, len(words), 500)
    ]
    data_dir = write_data_dir(tmp_path, playlists=corpus)
    assert_tables_equal(
        stem_vocabulary(spark, data_dir),
        run_reference_query("stem_vocabulary", data_dir),
    )


def test_cleaning(spark):
    expected = {
        "RT Best Mix!": "best mix",
        "rt rt mix": "rt mix",
        " rt art": " rt art",
        "see https://example.com/a?b=1 x now": "see  now",
        "http:// X-Mas\tCafé": "http xmas\tcaf",
        "노래": "",
        None: None,
    }
    names = make_df(spark, "name string", [(name,) for name in expected])
    assert dict(names.select("name", text.cleaned("name")).collect()) == expected


def test_tokenizer_splits_only_on_ascii_whitespace(spark):
    names = make_df(spark, "name string", [(" A\tb\nc\x0bd\x0ce\rÉ  no break　here ",)])
    assert names.select(text.tokens("name")).first()[0] == [
        "a",
        "b",
        "c",
        "d",
        "e",
        "é",
        "no break　here",
    ]
