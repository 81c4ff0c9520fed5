"""The English Snowball stemmer (Porter2), implemented as a chain of regex replacements.

Each rule references its input once, so the expression tree grows by one node per rule and works with Spark's
code generation. Input words are lowercase, so uppercase letters can be used as markers:

* ``Y`` is a ``y`` that acts as a consonant,
* ``M`` precedes a suffix that subsequent rules replace,
* ``Z`` terminates a word that later rules must not change.
"""

from collections.abc import Iterable, Iterator
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, str]

# Exception lists and suffix tables from the published algorithm.
_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT_WORDS = "sky|news|howe|atlas|cosmos|bias|andes"
_INVARIANT_SINGULARS = "inning|outing|canning|herring|earring|proceed|exceed|succeed"
_REGION_PREFIXES = "gener|commun|arsen"
_STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer|ization": "ize",
    "ational|ation|ator": "ate",
    "alism|aliti|alli": "al",
    "fulness|fulli": "ful",
    "ousli|ousness": "ous",
    "iveness|iviti": "ive",
    "biliti|bli": "ble",
    "(?<=lM?)ogi": "og",
    "lessli": "less",
    "(?<=[cdeghkmnrt]M?)li": "",
}
_STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate|iciti|ical": "ic",
    "ful|ness": "",
}
_STEP_4_SUFFIXES = "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize|(?<=[st])ion"

# Region R1 starts after the first consonant that follows a vowel, and R2 after the next such consonant.
_VOWEL = "[aeiouy]"
_NON_VOWEL = "[^aeiouy]"
_SYLLABLE = f"{_NON_VOWEL}*+{_VOWEL}++{_NON_VOWEL}"
_BEFORE_R1 = f"(?>{_REGION_PREFIXES}|{_SYLLABLE})"
_BEFORE_R2 = _BEFORE_R1 + _SYLLABLE
_HAS_VOWEL = f"{_NON_VOWEL}*+{_VOWEL}.*"
_ENDS_IN_SHORT_SYLLABLE = f"(?:{_VOWEL}{_NON_VOWEL}|.*{_NON_VOWEL}{_VOWEL}[^aeiouywxY])"


@cache
def stem(column: str) -> Column:
    """Stem the lowercase token in the named column. Characters outside a-z are treated as consonants."""
    word = F.col(column)
    for pattern, replacement in _stemming_rules():
        word = F.regexp_replace(word, f"(?s){pattern}", replacement)
    return word


def _stemming_rules() -> Iterator[Rule]:
    yield from _exception_rules()
    yield from _plural_rules()
    yield from _participle_rules()
    yield from _derivation_rules()
    yield from _final_suffix_rules()
    yield "Y", "y"
    yield "Z", ""


def _exception_rules() -> Iterator[Rule]:
    """Yield rules that mark short words and exceptions as final, normalize apostrophes and mark consonant ``y``."""
    yield r"^.{1,2}\z", "$0Z"
    yield "[‘’‛](?!.?Z)", "'"
    yield rf"^(?:{_INVARIANT_WORDS})\z", "$0Z"
    for word, irregular_stem in _IRREGULAR_STEMS.items():
        yield rf"^{word}\z", f"{irregular_stem}Z"
    yield "^'(?!.?Z)", ""
    yield f"(^|{_VOWEL})y", "$1Y"


def _plural_rules() -> Iterator[Rule]:
    """Yield rules that strip possessive and plural suffixes.

    Examples: mom's -> mom, caresses -> caress, cries -> cri, ties -> tie, gaps -> gap.
    """
    yield r"'(?:s'?)?\z", ""
    yield rf"^(?:(.*ss)es|(.{{2,}}i)e[sd]|(.?ie)[sd]|({_HAS_VOWEL}[^us])s)\z", "$1$2$3$4"
    yield rf"^(?:{_INVARIANT_SINGULARS})\z", "$0Z"


def _participle_rules() -> Iterator[Rule]:
    """Yield rules that strip participle suffixes and replace a final ``y`` after a consonant with ``i``.

    Examples: dancing -> danc, agreed -> agree, hoping -> hope, hopping -> hop, party -> parti.
    """
    yield rf"^({_HAS_VOWEL})(?:(?<!e)ed|ing)(?:ly)?\z", "$1M"
    yield rf"^({_BEFORE_R1}.*ee)d(?:ly)?\z", "$1"
    yield rf"^(.*(?:at|bl|iz)|(?={_BEFORE_R1}M){_ENDS_IN_SHORT_SYLLABLE})M\z", "$1e"
    yield r"(?:([bdfgmnprt])\1)?M\z", "$1"
    yield rf"^(.+{_NON_VOWEL})[yY]\z", "$1i"


def _derivation_rules() -> Iterator[Rule]:
    """Yield rules that reduce derivational suffixes, e.g. hopefulness -> hopeful -> hope."""
    yield from _replace_in_r1(_STEP_2_SUFFIXES)
    # Removing "ative" is part of step 3, so the marker stops the other step 3 rules from matching the exposed suffix.
    yield rf"^({_BEFORE_R2}.*)ative\z", "$1M"
    yield from _replace_in_r1(_STEP_3_SUFFIXES)
    yield "M", ""


def _final_suffix_rules() -> Iterator[Rule]:
    """Yield rules that strip remaining suffixes, e.g. adjustment -> adjust, cease -> ceas, controll -> control."""
    yield _longest_suffix_pattern([_STEP_4_SUFFIXES], _BEFORE_R2), "$1"
    yield rf"^(?:({_BEFORE_R2}.*)(?:e|(?<=l)l)|(?!{_ENDS_IN_SHORT_SYLLABLE}e\z)({_BEFORE_R1}.*)e)\z", "$1$2"


def _replace_in_r1(replacements: dict[str, str]) -> Iterator[Rule]:
    yield _longest_suffix_pattern(replacements, _BEFORE_R1), "$1M$2"
    for suffixes, replacement in replacements.items():
        yield rf"M(?:{suffixes})\z", replacement


def _longest_suffix_pattern(suffixes: Iterable[str], before_region: str) -> str:
    """Build a regex that captures (prefix)(suffix) if the word's longest matching suffix lies within the region."""
    return rf"^(?=(.*?)({'|'.join(suffixes)})\z){before_region}.*\2\z"
