"""Generate synthetic training examples for the PII tagger from an unlabeled corpus.

Synthetic names, handles, secrets, account and telephone numbers are injected into corpus passages,
whose original words are labeled as non-PII. Names appear in varied sentences alongside hard negatives
(places, organizations and headings), and numbers alongside non-PII ones such as ISBNs and timestamps.
Injected values may be repeated without context cues, which provides the training signal for skip edges.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract_all, regexp_replace

from tablelens.functions.randomness import DEFAULT_SEED, random_bits
from tablelens.llm import pii_words as words
from tablelens.operators.sampling import sample_at_most
from tablelens.runtime import materialize

PII_KINDS = ("name", "handle", "secret", "account", "telephone")
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Split sampled texts into passages of about this length, at word boundaries where possible.
PASSAGE_PATTERN = r"(?s).{1,400}\S{0,40}"
EXAMPLES_PER_TEXT = 12

# Long numbers and proper nouns in the corpus may be real PII, so they are removed rather than labeled as non-PII.
POSSIBLE_PII_PATTERN = r"[+(]?[0-9][ ().0-9-]{9,}[0-9] ?|(?<=[\p{L},]) \p{Lu}\p{Ll}+"

# A segment of an example: its text and its PII kind, or None if it is not PII.
LabeledSegment = tuple[str, str | None]

# Repeat counts for injected values. Negatives repeat more often so that repetition alone does not signal PII.
REPEATS = (0, 0, 0, 0, 1, 1, 2, 2, 4)
DECOY_REPEATS = (0, 0, 0, 0, 1, 1, 2, 2, 3, 6, 20)

NAME_PARTICLES = ("van", "von", "de", "van der", "da")

# Templates that give no context cue about the inserted value.
NEUTRAL_TEMPLATES = (
    "{}",
    "{}",
    "{},",
    "{}.",
    "({})",
    ". {}",
    ". {}",
    ".\n{}",
    "in {}",
    "is {}",
    "by {}",
    "to {}",
    "de {}",
)


def _assignment_templates(*keys: str) -> tuple[str, ...]:
    return tuple(
        key + suffix
        for key in keys
        for suffix in (": {}", "={}", " = {}", ' = "{}"', ': "{}"')
    )


# Context templates for each PII kind except names, in English, German, French and Spanish.
PII_TEMPLATES = {
    "handle": _assignment_templates(
        "username", "login", "user", "Benutzername", "usuario", "pseudo"
    ),
    "secret": (
        *_assignment_templates(
            "password",
            "passwd",
            "token",
            "secret",
            "api_key",
            "Passwort",
            "mot de passe",
            "contraseña",
        ),
        *("password is {}", "Bearer {}", "Bearer {}"),
    ),
    "account": (
        *NEUTRAL_TEMPLATES,
        "account {}",
        "card {}",
        "IBAN {}",
        "Konto {}",
        "compte {}",
        "cuenta {}",
    ),
    "telephone": (
        *NEUTRAL_TEMPLATES,
        "call {}",
        "phone: {}",
        "fax {}",
        "Tel. {}",
        "Telefon {}",
        "tél. {}",
        "teléfono {}",
    ),
}

# Common phone number formats, where # is a digit placeholder.
PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "+1 (###) ###-####",
    "+## ### #######",
    "0## #######",
)

# Formats of long numbers that are not PII: ISBNs, timestamps, order numbers and amounts.
NON_PII_NUMBER_FORMATS = (
    *(
        "ISBN 978##########",
        "ISBN: 979##########",
        "ISBN ##########",
        "ISBN #-###-#####-#",
        "978##########",
    ),
    *(
        "ISBN 978-#-###-#####-#",
        "978-#-##-######-#",
        "978-#-####-####-#",
        "978-##########",
    ),
    *(
        "16###########",
        "17###########",
        "17###########",
        "18###########",
        "15###########",
        "16########",
        "17########",
    ),
    *(
        "timestamp 1############",
        "ts=1############",
        "1############ ms",
        "20##-0#-1# 1#:3#:0#",
        "20##-0#-2#T0#:4#:1#Z",
    ),
    *(
        "order ########",
        "invoice 20##-#####",
        "#,###,###.##",
        "3.##########",
        "19##-20##",
        "doi:10.####/######",
    ),
)

# Templates for negative examples: proper nouns and values that are not PII.
NEGATIVE_TEMPLATES = (
    *NEUTRAL_TEMPLATES * 2,
    *_assignment_templates("mode", "Topic"),
    "version {}",
    "page {}",
    "it is {}",
    '"{}"',
)
NON_PII_PHRASES = (
    *(
        "Dear customer,",
        "the password is wrong",
        "the user can",
        "a token of thanks",
        "the name is long",
    ),
    *(
        "please contact us",
        "a secret place",
        "take account of",
        "the card game",
        "the login page",
        "the author of",
    ),
)


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` and ``spans`` on the executors.

    Up to half inject PII into passages drawn from any position in a sample of the texts. The rest are
    fully synthetic, so ``docs`` may be empty.
    """
    texts = docs.select("doc_id", col("text").cast("string"))
    texts = sample_at_most(
        texts, n_examples // EXAMPLES_PER_TEXT + 1, texts.columns, seed
    )
    passage_array = regexp_extract_all(
        regexp_replace("text", POSSIBLE_PII_PATTERN, ""), lit(PASSAGE_PATTERN), 0
    )
    passages = materialize(
        texts.select(explode(passage_array).alias("passage")).distinct()
    )
    passages = sample_at_most(passages, n_examples // 2, ["passage"], seed).withColumn(
        "id", lit(-1)
    )
    empty_passages = docs.sparkSession.range(n_examples - passages.count()).withColumn(
        "passage", lit("")
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(
                    _generate_example(random.Random(row["seed"]), row["passage"])
                    for row in batch.to_pylist()
                )
            )
            yield pa.record_batch({"text": texts, "spans": pa.array(spans, SPANS_TYPE)})

    seeded = passages.unionByName(empty_passages).withColumn(
        "seed", random_bits(seed, "example", "passage", "id")
    )
    return seeded.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "seed"
    ).mapInArrow(generate_batches, EXAMPLES_SCHEMA)


def _generate_example(rng: random.Random, passage: str) -> tuple[str, list[tuple]]:
    case_fn = rng.choices((str, str.upper, str.title), weights=(36, 2, 1))[0]
    parts = [[(word, None)] for word in case_fn(passage).split(" ")]
    insertions = [
        [(rng.choice(NON_PII_PHRASES), None)],
        [(_fill_digits(rng, rng.choice(NON_PII_NUMBER_FORMATS)), None)],
    ]
    for _ in range(rng.randint(3, 7)):
        sentence = _generate_sentence(rng)
        insertions.append(
            [(rng.choice([". ", ".\n", "\n", "\n\n\n"]), None), *sentence]
        )
        insertions += (
            part
            for value, kind in sentence
            if kind
            for part in _generate_repeat_mentions(rng, value, kind)
        )
    for kind in rng.choices(PII_KINDS[1:], weights=(1, 3, 1, 1), k=rng.randint(0, 3)):
        insertions += _generate_mentions(
            rng, PII_TEMPLATES[kind], _generate_pii_value(rng, kind), kind
        )
    if rng.random() < 0.2:
        access_key = _draw(
            rng,
            rng.choice([string.ascii_uppercase, string.ascii_letters]) + string.digits,
            16,
            40,
        )
        insertions += _generate_mentions(rng, NEUTRAL_TEMPLATES, access_key, "secret")
    if rng.random() < 0.05 and (passage_words := re.findall(r"[^\W\d]+", passage)):
        first_word, second_word = (
            word.title() for word in rng.choices(passage_words, k=2)
        )
        repeated_phrase = rng.choice(
            [
                f"\n{first_word} {second_word}.",
                f"{first_word} ",
                f"{rng.choice(NAME_PARTICLES)} ",
            ]
        )
        insertions.append([(repeated_phrase * rng.randint(3, 20), None)])
    for part in _generate_mentions(
        rng, NEGATIVE_TEMPLATES, _generate_word(rng).title(), None
    ):
        insertions.append(
            [
                (f"{_generate_filler(rng)} ", None),
                *part,
                (f" {_generate_filler(rng)}", None),
            ]
        )
    insertions += _generate_mentions(
        rng, NEGATIVE_TEMPLATES, _generate_non_pii_value(rng), None
    )
    for part in insertions:
        position = rng.randint(0, len(parts))
        parts.insert(
            position,
            [
                *part,
                (
                    f" {_generate_filler(rng)}" * (rng.random() < 0.5 or not passage),
                    None,
                ),
            ],
        )

    text, spans = "", []
    for value, kind in (segment for part in parts for segment in (*part, (" ", None))):
        if kind:
            spans.append((kind, len(text), len(text + value)))
        text += value
    return text, spans


def _generate_sentence(rng: random.Random) -> list[LabeledSegment]:
    template = rng.choice(words.SENTENCE_TEMPLATES)
    parts = re.split(
        r"\{(\w+)}",
        (
            template
            if template.endswith((".", "?"))
            else template + rng.choice(["\n", "\n\n\n"])
        ),
    )
    return [
        _fill_slot(rng, part) if index % 2 else (part, None)
        for index, part in enumerate(parts)
    ]


def _fill_slot(rng: random.Random, slot: str) -> LabeledSegment:
    def sample_phrase(*word_lists) -> str:
        return " ".join(rng.choice(options) for options in word_lists).replace("_", " ")

    if slot in ("a", "b"):
        slot = rng.choice(
            ["person"] * 4 + ["place", "place", "body", "body", "heading"]
        )
    topics = [word.title() for word in rng.sample(words.TOPIC_WORDS, 3)]
    pseudowords = [_generate_word(rng).title()]
    match slot:
        case "person" | "anyone":
            return _generate_name(rng, may_be_unknown_alone=slot == "anyone"), "name"
        case "place":
            base_names = rng.choice([pseudowords, topics, words.PLACES])
            patterns = [
                (words.PLACES,),
                (words.PLACE_PREFIXES, base_names),
                (base_names, words.PLACE_SUFFIXES),
            ] * 2 + [(pseudowords,)]
            return sample_phrase(*rng.choice(patterns)), None
        case "body":
            base_names = rng.choice(
                [
                    pseudowords,
                    topics,
                    words.PLACES,
                    [_draw(rng, string.ascii_uppercase, 2, 5)],
                ]
            )
            patterns = [
                (words.PRODUCTS,),
                (base_names,),
                (words.PRODUCTS, rng.choice([base_names, words.PRODUCTS])),
            ]
            patterns += [(base_names, words.ORGANIZATION_SUFFIXES)] * 2 + [
                (base_names, topics, words.ORGANIZATION_SUFFIXES)
            ]
            return (
                sample_phrase(
                    *rng.choice(
                        [*patterns, (words.ORGANIZATION_SUFFIXES, ["of"], base_names)]
                    )
                ),
                None,
            )
        case "heading":
            heading_words = rng.choice(
                [
                    topics[:1],
                    topics[:2],
                    topics[:2],
                    topics,
                    topics[:1] + pseudowords,
                    topics[:2] + pseudowords,
                ]
            )
            return " ".join(rng.sample(heading_words, len(heading_words))), None
        case "age":
            return str(rng.randint(1, 90)), None
        case "words":
            return _generate_filler(rng), None
        case "Words":
            return _generate_filler(rng).capitalize(), None
        case "Word" | "Role":
            return (
                sample_phrase(
                    words.STOP_WORDS if slot == "Word" else words.ROLES
                ).capitalize(),
                None,
            )
    return sample_phrase(words.SLOT_WORDS[slot]), None


def _generate_filler(rng: random.Random) -> str:
    word_lists = rng.choices(
        (words.STOP_WORDS, words.TOPIC_WORDS, [_generate_word(rng)]),
        weights=(5, 2, 3),
        k=rng.randint(1, 4),
    )
    return " ".join(
        "I" if word == "i" else word for word in map(rng.choice, word_lists)
    )


def _generate_name(rng: random.Random, may_be_unknown_alone: bool) -> str:
    """Generate a person's name. Most parts are pseudowords, since most real names will also be out of vocabulary."""
    given, second_given, surname, second_surname = (
        rng.choice(known_names) if rng.random() < 0.3 else _generate_word(rng).title()
        for known_names in (
            words.GIVEN_NAMES,
            words.GIVEN_NAMES,
            words.SURNAMES,
            words.SURNAMES,
        )
    )
    middle = rng.choice(
        [second_given, f"{second_given[0]}.", rng.choice(NAME_PARTICLES)]
    )
    variants = (
        [f"{given} {surname}"] * 14
        + [f"{given} {middle} {surname}"] * 2
        + [rng.choice(words.GIVEN_NAMES)] * 4
    )
    variants += [
        rng.choice(
            [
                f"{given} {surname}-{second_surname}",
                f"{given}-{second_given} {surname}",
                f"{given} O'{surname}",
            ]
        )
    ]
    return rng.choice(variants + [given, surname] * 7 * may_be_unknown_alone)


def _generate_mentions(
    rng: random.Random, templates: tuple[str, ...], value: str, kind: str | None
) -> list[list[LabeledSegment]]:
    return [
        _fill_template(rng.choice(templates), value, kind),
        *_generate_repeat_mentions(rng, value, kind),
    ]


def _generate_repeat_mentions(
    rng: random.Random, value: str, kind: str | None
) -> list[list[LabeledSegment]]:
    short_form = value.split()[-1] if value[0].isalpha() else value
    inflected = [
        short_form + suffix * (short_form.isalpha() and len(short_form) > 5)
        for suffix in ("s", "a", "en")
    ]
    variants = [value, value, *[short_form] * 6, short_form.upper(), *inflected]
    repeats = rng.choices(variants, k=rng.choice(REPEATS if kind else DECOY_REPEATS))
    return [
        _fill_template(rng.choice(NEUTRAL_TEMPLATES), variant, kind)
        for variant in repeats
    ]


def _fill_template(template: str, value: str, kind: str | None) -> list[LabeledSegment]:
    prefix, suffix = template.split("{}")
    return [(prefix, None), (value, kind), (suffix, None)]


def _fill_digits(rng: random.Random, template: str) -> str:
    return "".join(
        rng.choice(string.digits) if char == "#" else char for char in template
    )


def _draw(rng: random.Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _generate_word(rng: random.Random) -> str:
    """Generate a pseudoword: random letters, or the start of one known word joined to the end of another."""
    if rng.random() < 0.6:
        return _draw(rng, string.ascii_lowercase + "aeiou" * 2, 3, 12)
    word_lists = words.GIVEN_NAMES, words.SURNAMES, words.PLACES, words.TOPIC_WORDS
    first_word, second_word = (
        re.sub(r"[\W_]", "", rng.choice(word_list).lower())
        for word_list in rng.choices(word_lists, k=2)
    )
    return (
        first_word[rng.choice([0, 0, 1]) :][: rng.randint(2, 6)]
        + second_word[-rng.randint(2, 6) :]
    )


def _generate_pii_value(rng: random.Random, kind: str) -> str:
    if kind == "telephone":
        return _fill_digits(rng, rng.choice(PHONE_FORMATS))
    alphanumeric = string.ascii_letters + string.digits
    values_by_kind = {
        "handle": [
            _generate_word(rng) + _draw(rng, string.digits, 1, 4),
            f"{_generate_word(rng)}_{rng.randrange(100)}",
        ],
        "secret": [
            _draw(rng, "0123456789abcdef", 12, 48),
            _draw(rng, "0123456789ABCDEF", 12, 48),
            _draw(rng, alphanumeric, 8, 44),
            _generate_word(rng).title() + _draw(rng, string.digits, 1, 4),
        ],
        "account": [
            _draw(rng, string.digits, 12, 19),
            " ".join(_draw(rng, string.digits, 4, 4) for _ in range(4)),
            _draw(rng, string.ascii_uppercase, 2, 2)
            + _draw(rng, string.digits, 16, 21),
        ],
    }
    return rng.choice(values_by_kind[kind])


def _generate_non_pii_value(rng: random.Random) -> str:
    year = rng.randint(1900, 2030)
    version = f"{rng.randrange(20)}.{rng.randrange(100)}"
    date = f"{year}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    model_number = _draw(rng, string.ascii_letters, 1, 3) + _draw(
        rng, string.digits, 1, 3
    )
    pseudowords = [
        _generate_word(rng),
        _draw(rng, string.ascii_letters, 1, 3)
        + _generate_word(rng)[: rng.randint(1, 11)].title(),
    ]
    return rng.choice(
        [
            str(year),
            version,
            date,
            model_number,
            _draw(rng, string.digits, 1, 8),
            *pseudowords,
        ]
    )
