"""Synthetic labelled sentences for training the default PII model.

Values are generated from templates, in which ``#`` is a digit, ``N`` a digit from 2 to 9, ``H`` a
hexadecimal digit, ``W`` a word, ``L`` a Luhn check digit and ``KK`` the check digits of an IBAN.
"""

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PLACEHOLDER_ALPHABETS = {"#": string.digits, "N": "23456789", "H": "0123456789abcdef"}

# Value templates and their context phrases. A bare "{}" means the format needs no context.
_PII_TEMPLATES = (
    (
        (
            "W.W@W.example",
            "W##@W.W.example",
            "W [at] W [dot] example",
            "W.W(at)W.example",
        ),
        ("{}", "write to {}", "email: {}", "contact {}"),
    ),
    (
        (
            "1##.N#.1##.N",
            "N#.1##.N.1##",
            "2001:db8::HHHH:HHH",
            "2001:db8:HH:H:HHHH:HHH:HH:HHHH",
        ),
        ("{}", "login from {}", "client {}", "IP address {}"),
    ),
    (
        (
            "4##############L",
            "5### #### #### ###L",
            "4###.####.####.###L",
            "37## ###### ####L",
        ),
        ("{}", "card {}", "paid with {}", "Visa: {}"),
    ),
    (
        ("37############L", "4### #### #### ####"),
        ("card number {}", "pay with Amex {}"),
    ),
    (
        (
            "+1 (N##) 555-####",
            "+44 20 #### ####",
            "(N##) N##-####",
            "N##-N##-####",
            "0N ## ## ## ##",
        ),
        ("{}", "call {}", "Tel. {}", "reach me on {}"),
    ),
    (
        ("N##.N##.####", "0N# #######", "0N## ### ###", "0N#/######", "N##-####"),
        ("phone: {}", "call us on {}", "mobile {}", "fax {}"),
    ),
    (
        ("1##-N#-###N", "4##-N#-###N", "5##-N#-###N"),
        ("{}", "SSN {}", "taxpayer number {}"),
    ),
    (("2##N####N", "3## N# ###N"), ("SSN: {}", "social security number {}")),
    (
        (
            "DEKK #### #### #### #### ##",
            "FRKK#######################",
            "ESKK####################",
        ),
        ("{}", "IBAN {}", "transfer to {}"),
    ),
)
_NON_PII_TEMPLATES = (
    (
        (
            "20##-0N-1#",
            "1#.0N.19##",
            "0N/1#/20##",
            "19##-20##",
            "1#:3#:0#",
            "N#-N##",
            "N#.##",
        ),
        ("{}", "dated {}", "pages {}", "version {}", "call at {}", "paid {}"),
    ),
    (
        (
            "N## ### ###",
            "N#.###.###",
            "N########",
            "1############",
            "N# N# N# N#",
            "N#.######",
        ),
        ("{}", "total {}", "{} people", "{} EUR", "${}", "timestamp {}"),
    ),
    (
        (
            "978##########",
            "9###############",
            "1###-####-####-####",
            "XZ##########",
            "AB## #### ####",
        ),
        ("{}", "ISBN {}", "tracking {}", "serial {}"),
    ),
    (
        ("N##-N##-####", "N##-####", "1##-N#-###N", "0N# #######", "37############L"),
        (
            "order {}",
            "part no. {}",
            "invoice #{}",
            "SKU-{}",
            "files/{}/index",
            "ticket {}",
        ),
    ),
)


def generate_example_sentences(
    spark: SparkSession, count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``text`` annotated with PII ``spans``. Half are hard negatives."""
    rng = random.Random(seed)
    sentences = [_generate_sentence(rng, personal=i % 2 == 0) for i in range(count)]
    schema = "array<struct<text: string, spans: array<struct<start: int, end: int>>>>"
    parsed = F.from_json(F.lit(json.dumps(sentences)), schema)
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def _generate_sentence(rng: random.Random, personal: bool) -> dict:
    templates, phrases = rng.choice(_PII_TEMPLATES if personal else _NON_PII_TEMPLATES)
    prefix, _, suffix = rng.choice(phrases).partition("{}")
    before = (
        _fill_template(rng, rng.choice(("", "W ", "W W. ", "W W, W ", "W\n"))) + prefix
    )
    after = suffix + _fill_template(
        rng, rng.choice(("", ".", " W W", ", W W.", ". W", "\nW"))
    )
    value = _fill_template(rng, rng.choice(templates))
    spans = (
        [{"start": len(before), "end": len(before) + len(value)}] if personal else []
    )
    return {"text": before + value + after, "spans": spans}


def _fill_template(rng: random.Random, template: str) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(_PLACEHOLDER_ALPHABETS[match[0]])

    value = re.sub("[#NHW]", fill_placeholder, template)
    digits = re.sub("[^0-9]", "", value)
    if value.endswith("L"):
        weighted_digits = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits))
        )
        return value[:-1] + str(
            -sum(sum(divmod(number, 10)) for number in weighted_digits) % 10
        )
    if "KK" in value:
        country_digits = "".join(str(int(letter, 36)) for letter in value[:2])
        return value.replace(
            "KK", f"{98 - int(digits + country_digits) * 100 % 97:02d}"
        )
    return value
