"""Synthetic sentences with labelled personal data, for training when no annotated text is available.

Each value is generated randomly from a template, where ``9`` is a digit, ``Z`` an uppercase letter, ``z`` a lowercase
letter, ``§`` a hexadecimal digit, ``¤`` any letter or digit, and a name in braces a word of that type.
"""

import random
import re
import string

from reelrank.llm.personal_patterns import Span
from reelrank.llm.span_features import PART_WORDS

# Context prefixes and value formats for each entity kind. An empty prefix lets the value appear without context.
ENTITIES = {
    "person": (
        "Mr. |Mrs. |Ms |Dr. |Prof. |Herr |Frau |Madame |Sr. |my name is |Name: |Dear |signed by |Regards, |Dear Mr. ",
        "{Word} {Word}|{Word} {Word}|{Word}|{Word} Z. {Word}|{Word} {Word}-{Word}|{Word} {Word} {Word}",
    ),
    "address": (
        "||lives at |Address: ",
        "99 {Word} {Street}|999 {Word} {Street}|9999 {Word} {Word} {Street}|9 {Word} {Street}|{Word} Straße 99|"
        "99 rue {Word}|Calle {Word} 99",
    ),
    "birthdate": (
        "born on |born |date of birth: |DOB: |geboren am |né le |nacido el |birthday is ",
        "9999-99-99|99/99/9999|9/99/9999|99.99.9999|99 {Month} 9999|9 {Month} 9999|{Month} 99, 9999|{Month} 9, 9999",
    ),
    "telephone": (
        "call |call me at |phone: |Tel. |mobile |phone number is |Telefon: ",
        "(999) 999-9999|999-999-9999|999.999.9999|999 999 9999|999-9999|9999999999|9999 9999999|99 99 99 99 99",
    ),
    "mailbox": (
        "||write to |mail: ",
        "{word} at {word} dot {domain}|{word}.{word} at {word} dot {domain}|{word} [at] {word} [dot] {domain}|"
        "{word}(at){word}.{domain}|{word}[at]{word}[dot]{domain}|{word} (at) {word} (dot) {domain}|"
        "{word} dot {word} at {word} dot {domain}|{word} @ {word}.{domain}|{word}.{word} [at] {word}.{domain}",
    ),
    "ssn": ("|SSN: |social security number ", "999-99-9999"),
    "iban": (
        "|IBAN |IBAN: |account ",
        f"ZZ99 9999 9999 9999 9999 99|ZZ99 ZZZZ 9999 9999 9999 99|ZZ99 9999 9999 9999 9999 9999|ZZ{'9' * 20}",
    ),
    "secret": (
        'token = "|api_key = \'|secret: |password: |password is |API key |TOKEN=|"secret": "',
        f"{'§' * 40}|{'§' * 32}|{'¤' * 23}9|{'¤' * 39}9|zz_{'¤' * 30}9|zz-{'¤' * 30}9|{{word}}99|{{Word}}9999",
    ),
}
# Formats that count as personal data even without a context prefix.
UNAMBIGUOUS_FORMATS = {"telephone": "(999) 999-9999|999-999-9999|999.999.9999"}
# Formats that resemble personal data but should not be labelled.
HARD_NEGATIVE_FORMATS = (
    "9|99|999|9999|9.9|9.9.9|version 9|9,999.99|$99.99|99%|99:99|9999-99-99|99/99/9999|99.99.9999|99 {Month} 9999|"
    "{Month} 9, 9999|9999-9999|pages 999-9999|ISBN 999-9-99-999999-9|order 9999999999|9999 9999 9999 9999|999.999.999|"
    f"{'9' * 16}|{'9' * 13}|999.999.999.999|ZZ ZZ-ZZ 9.9|commit {'§' * 40}|{'§' * 32}|{{Word}} {{Word}}|{{Word}} 99|"
    "99 {Word} {Word}|{Word} {Word}, {Word} 9.9|the name of|name {word}|the key to|key {word}|a token {word}|"
    "the secret is {word}|password {word}|the dot|at {word}|born in 9999|call {word}|the {word} road|@{word}|"
    "{word}99|Z9|{word}.{domain}|name. {Word}|dear {word}|key. {Word}|key 9"
)
# Markup and decorative punctuation that may follow every word in noisy text.
NOISE_TOKENS = [
    "!!",
    "***",
    "###",
    "%%%",
    "&&&",
    "$$$",
    " |",
    " -",
    "...",
    "</b>",
    "/",
    ":",
    "=",
]
COMMON_WORDS = "the of and to a in is for with on at by that from der die und le la de el que".split()
SYLLABLES = [consonant + vowel for consonant in "bdfghklmnprstvw" for vowel in "aeiou"]
ALPHABETS = {
    "9": string.digits,
    "Z": string.ascii_uppercase,
    "z": string.ascii_lowercase,
    "§": "0123456789abcdef",
    "¤": string.ascii_letters + string.digits,
}
PLACEHOLDER = re.compile(r"\{(\w+)\}|[9Zz§¤]")


def generate_synthetic_examples(
    n_examples: int, seed: int = 42
) -> list[tuple[str, list[Span]]]:
    """Generate ``(text, spans)`` examples, each with one or two entities or hard negatives among random words."""
    rng, examples = random.Random(seed), []
    for _ in range(n_examples):
        text, spans = _random_filler(rng), []
        for _ in range(rng.choice([1, 1, 2])):
            if rng.random() < 0.45:
                text += _fill_template(rng, HARD_NEGATIVE_FORMATS)
            else:
                kind = rng.choice(list(ENTITIES))
                prefixes, formats = ENTITIES[kind]
                if kind in UNAMBIGUOUS_FORMATS and rng.random() < 0.3:
                    prefixes, formats = "", UNAMBIGUOUS_FORMATS[kind]
                prefix = rng.choice(prefixes.split("|"))
                value = _fill_template(rng, formats)
                spans.append((kind, len(text + prefix), len(text + prefix + value)))
                text += (
                    prefix + value + (prefix[-1] if prefix.endswith(("'", '"')) else "")
                )
            text += _random_separator(rng) + _random_filler(rng, at_least=1)
        if rng.random() < 0.1:
            words = (_word(rng, "word") + rng.choice(["", ",", "."]) for _ in range(4))
            text += " ".join(word + rng.choice(NOISE_TOKENS) for word in words)
        examples.append((text.rstrip(), spans))
    return examples


def _word(rng: random.Random, word_type: str) -> str:
    vocabulary = PART_WORDS.get(word_type.lower())
    word = (
        rng.choice(vocabulary.split())
        if vocabulary
        else "".join(rng.choices(SYLLABLES, k=3))
    )
    return word.capitalize() if word_type.istitle() else word


def _fill_template(rng: random.Random, formats: str) -> str:
    def fill_placeholder(match: re.Match) -> str:
        return _word(rng, match[1]) if match[1] else rng.choice(ALPHABETS[match[0]])

    return PLACEHOLDER.sub(fill_placeholder, rng.choice(formats.split("|")))


def _random_separator(rng: random.Random) -> str:
    return rng.choice(
        [" ", " ", " ", " ", ", ", "\n", ".\n", f". {_word(rng, 'Word')} "]
    )


def _random_filler(rng: random.Random, at_least: int = 0) -> str:
    words = (
        rng.choice([rng.choice(COMMON_WORDS), _word(rng, "word")])
        for _ in range(rng.randint(at_least, 2))
    )
    return "".join(word + _random_separator(rng) for word in words)
