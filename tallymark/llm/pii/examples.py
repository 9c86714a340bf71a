"""Generate synthetic training examples for an unlabeled corpus.

Corpus passages provide the CRF with ordinary background text. Random PII mentions are generated
from common templates and inserted into them, along with context-free repeats and hard negatives.
None of the names, numbers or secrets generated here is real.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymark.llm.batches import map_in_batches, sanitize_utf8
from tallymark.llm.pii.patterns import Span, is_card_number, find_pattern_spans
from tallymark.llm.sampling import sample_rows

PASSAGE_WORDS = 200
MAX_WORD_LENGTH = 64

# Templates that introduce PII in English, German, French and Spanish; {} is the mention.
NAME_TEMPLATES = (
    "Mr. {}",
    "Mrs. {}",
    "Ms. {}",
    "Mr {}",
    "Dr. {}",
    "Prof. {}",
    "Dear {}",
    "my name is {}",
    "signed by {}",
    "Regards, {}",
    "Name: {}",
    "Herr {}",
    "Frau {}",
    "ich heiße {}",
    "Monsieur {}",
    "Madame {}",
    "je m'appelle {}",
    "Señor {}",
    "Señora {}",
    "me llamo {}",
)
SECRET_TEMPLATES = (
    'token = "{}"',
    "token: {}",
    "password: {}",
    'password = "{}"',
    "password is {}",
    "api_key={}",
    'secret = "{}"',
    "Bearer {}",
)
PHONE_TEMPLATES = (
    "phone: {}",
    "Tel. {}",
    "call {}",
    "call me at {}",
    "fax {}",
    "mobile {}",
)
# Negative templates: similar in structure, but the mention is not PII.
PLACE_TEMPLATES = (
    "in {}",
    "near {}",
    "the {} project",
    "St. {}",
    "Topic: {}",
    "{} Street",
    "{}",
)
HASH_TEMPLATES = ("commit {}", "checksum: {}", 'id = "{}"', "{}")
NUMBER_TEMPLATES = ("order {}", "No. {}", "on {}", "total: {}", "{}")
# A repeat may follow a stop word, which must not count as evidence against the name label.
REPEAT_TEMPLATES = ("{}", "{}", "{}", "the {}", "and {}", "with {}")
# Delimiters that mark the end of a name when capitalization does not.
NAME_ENDINGS = (
    ",",
    ",",
    ",",
    ".",
    ".",
    ".",
    " and",
    " from",
    " in",
    " said",
    " was",
    " und",
    " et",
    " y",
)
# Number formats; # is a digit.
PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "0### ######",
    "0# ## ## ## ##",
    "###-####",
)
NUMBER_FORMATS = (
    "####",
    "###",
    "####-##-##",
    "#.#.#",
    "##,###",
    "####-####",
    "################",
)

_SECRET_ALPHABETS = (
    string.hexdigits[:16],
    string.ascii_letters + string.digits,
    string.ascii_lowercase,
)
_SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"(?i)\b(?:token|password|secret|api_key) ?[=:] ?\"?(\w{8,})"
)
_EXAMPLE_TYPE = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)

Phrase = tuple[str, str, str | None]
"""A template, the mention that fills it, and the mention's PII kind (``None`` if not PII)."""


def bootstrap_examples(
    docs: DataFrame, text_col: str = "text", n_examples: int = 1000
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` and ``spans`` from a document sample of that size.

    If the corpus is smaller, its passages are reused with different mentions. An empty corpus
    yields no examples.
    """
    sample_df = sample_rows(
        docs.select(sanitize_utf8(col(text_col)).alias("text")), n_examples
    )
    passage = map_in_batches(
        col("text"),
        lambda: lambda batch: pa.array(map(_extract_passage, batch.to_pylist())),
        "string",
    )
    passages = sorted(row[0] for row in sample_df.select(passage).collect())
    seeds = range(n_examples if passages else 0)
    examples = [
        _generate_example(passages[seed % len(passages)], random.Random(seed))
        for seed in seeds
    ]
    return docs.sparkSession.createDataFrame(examples, _EXAMPLE_TYPE)


def _extract_passage(text: str) -> str:
    words = [word for word in text.split(" ") if len(word) <= MAX_WORD_LENGTH]
    start = random.Random(text).randint(0, max(len(words) - PASSAGE_WORDS, 0))
    return " ".join(words[start : start + PASSAGE_WORDS])


def _generate_example(passage: str, dice: random.Random) -> tuple[str, list[Span]]:
    optional_generators = (
        _generate_place_phrases,
        _generate_headline,
        _generate_secret_phrases,
        _generate_phone_phrases,
        _generate_validated_numbers,
    )
    generators = (
        _generate_person_phrases,
        _generate_hard_negatives,
        _generate_lowercase_nouns,
        *dice.sample(optional_generators, 2),
    )
    phrases = [phrase for generator in generators for phrase in generator(dice)]
    dice.shuffle(phrases)
    # Split before lowercase words so that ordinary text separates any two phrases.
    segments = re.split(r" (?=[a-z]+ )", passage)
    segments += ["and"] * (len(phrases) - len(segments))
    insertions = dict(zip(dice.sample(range(len(segments)), len(phrases)), phrases))
    text, spans = "", []
    for index, segment in enumerate(segments):
        text += segment + " "
        if index in insertions:
            template, mention, kind = insertions[index]
            start = len(text) + template.index("{}")
            spans += [(kind, start, start + len(mention))] if kind else []
            text += template.format(mention) + dice.choice((" ", " ", " ", ", ", ". "))
    secrets = [
        ("secret", *match.span(1))
        for match in _SECRET_ASSIGNMENT_PATTERN.finditer(text)
    ]
    return text, sorted({*spans, *secrets, *find_pattern_spans(text)})


def _generate_person_phrases(dice: random.Random) -> Iterator[Phrase]:
    return _generate_proper_noun_phrases(dice, NAME_TEMPLATES, "name")


def _generate_place_phrases(dice: random.Random) -> Iterator[Phrase]:
    return _generate_proper_noun_phrases(dice, PLACE_TEMPLATES, None)


def _generate_hard_negatives(dice: random.Random) -> Iterator[Phrase]:
    """Scramble a name template's letters so the model cannot rely on punctuation and case alone."""
    scrambled = re.sub(
        "[a-z]", lambda _: dice.choice("aeinthw"), dice.choice(NAME_TEMPLATES)
    )
    return _generate_proper_noun_phrases(dice, (scrambled,), None)


def _generate_lowercase_nouns(dice: random.Random) -> Iterator[Phrase]:
    """Generate a lowercase name and a lowercase negative, which also simulate uncased scripts."""
    for generator in (
        _generate_person_phrases,
        dice.choice((_generate_hard_negatives, _generate_place_phrases)),
    ):
        (template, mention, kind), *repeats = generator(dice)
        if " " not in mention or dice.random() < 0.5:
            template += dice.choice(NAME_ENDINGS)
        yield dice.choice((template, template.lower())), mention.lower(), kind
        yield from [("{}", variant.lower(), kind) for _, variant, _ in repeats[:1]]


def _generate_random_word(dice: random.Random, shortest: int = 3) -> str:
    return "".join(
        dice.choices(string.ascii_lowercase, k=dice.randint(shortest, 12))
    ).title()


def _generate_headline(dice: random.Random) -> Iterator[Phrase]:
    title = " ".join(_generate_random_word(dice) for _ in range(dice.randint(2, 8)))
    yield "{}", dice.choice((title, title.upper())), None


def _generate_proper_noun_phrases(
    dice: random.Random, templates: tuple[str, ...], kind: str | None
) -> Iterator[Phrase]:
    first = _generate_random_word(dice, shortest=2)
    last = _generate_random_word(dice)
    yield dice.choice(templates), dice.choice((last, f"{first} {last}")), kind
    plural = f"{last}s" if len(last) > 4 else last
    apply_case = dice.choice((str, str, str.lower))
    for _ in range(dice.choice((0, 1, 1, 2, 3, 8))):
        variant = dice.choice((last, last, last, last.upper(), plural))
        yield dice.choice(REPEAT_TEMPLATES), apply_case(variant), kind


def _generate_secret_phrases(dice: random.Random) -> Iterator[Phrase]:
    for templates, kind in ((SECRET_TEMPLATES, "secret"), (HASH_TEMPLATES, None)):
        alphabet = dice.choice(_SECRET_ALPHABETS)
        value = "".join(dice.choices(alphabet, k=dice.choice((8, 12, 16, 24, 32, 40))))
        yield dice.choice(templates), value, kind
        yield from [("{}", value, kind)] * dice.randint(0, 2)


def _generate_phone_phrases(dice: random.Random) -> Iterator[Phrase]:
    cases = (
        (PHONE_TEMPLATES, PHONE_FORMATS, "phone"),
        (NUMBER_TEMPLATES, NUMBER_FORMATS, None),
    )
    for templates, formats, kind in cases:
        value = _fill_random_digits(dice, dice.choice(formats))
        yield dice.choice(templates), value, kind
        yield from [("{}", value, kind)] * dice.randint(0, 1)


def _generate_validated_numbers(dice: random.Random) -> Iterator[Phrase]:
    """Generate numbers that the patterns match, plus truncated repeats that they miss."""
    card_prefix = _fill_random_digits(dice, "4### #### #### ###")
    card = next(
        card_prefix + digit
        for digit in string.digits
        if is_card_number(card_prefix + digit)
    )
    local_number = _fill_random_digits(dice, "###-####")
    yield from (("{}", card, "card"), ("ending in {}", card[-4:], "card"))
    yield from (
        ("{}", _fill_random_digits(dice, "+# ### ") + local_number, "phone"),
        ("{}", local_number, "phone"),
    )
    yield "ending in {}", _fill_random_digits(dice, "####"), None


def _fill_random_digits(dice: random.Random, number_format: str) -> str:
    return re.sub("#", lambda _: dice.choice(string.digits), number_format)
