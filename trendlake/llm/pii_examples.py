"""Synthetic labelled texts for bootstrapping the PII model without handling real personal data.

All values are randomly generated. Each text contains either PII or hard negatives with a similar format. Unambiguous
values often appear without context or next to each other; ambiguous values count as PII only after a cue word.
"""

import string
import uuid
from collections.abc import Iterator
from random import Random

from pyspark.sql import DataFrame, SparkSession

from trendlake.llm import filler, tasks
from trendlake.llm.pii_candidates import (
    CUES,
    NON_PII_CUES,
    KINDS,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
# Template placeholders: each expands to one random character from its alphabet, and * expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "&": string.ascii_uppercase,
    "^": string.ascii_uppercase + "234567",
    "~": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
}
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "*.*@*.com",
        "*##@*.example.org",
        "* [at] * [dot] com",
        "*(at)*.net",
        "* at * dot org",
        "*.* AT * DOT com",
    ),
    "ip": (
        "1##.%#.%.1##",
        "%#[.]1##[.]%#[.]%",
        "2001:db8:~~~~::~~~",
        "2~~~:~~~~:~~~:~~~~:~:~~~~:~~~:~~~~",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "4###.####.####.####",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-8##-%##-####",
        "+%# %## ####",
        "+1 (###) %##-####",
        "0% ## ## ## ##",
        "0%# #### ####",
    ),
    "national_id": ("1##-%#-###%", "4##-#%-%###"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00^^^^##############",
        "FR00 #### #### #### #### #### ###",
    ),
    "birth_date": (),
    "secret": (
        "AKIA" + "^" * 16,
        "ASIA" + "&" * 16,
        "ghp_" + "?" * 36,
        "sk-" + "?" * 32,
        "xoxb-" + "?" * 24,
        ".".join(["eyJ" + "?" * 20] * 3),
    ),
}
_AMBIGUOUS_TEMPLATES = {
    "email": (),
    "ip": (),
    "card": ("################", "#### #### #### ####"),
    "phone": ("%#########", "%##-####", "%## ### ###", "%## ### ####"),
    "national_id": ("%########", "### ## ####"),
    "iban": ("ES## #### #### #### #### ####",),
    "birth_date": (
        "19##-0%-1#",
        "1#/0%/19##",
        "2%.0%.200#",
        "% March 19##",
        "June 1#, 19##",
    ),
    "secret": ("~" * 40, "~" * 32, "~" * 18, "?" * 24, "?" * 10, "*##!", "*####"),
}
_NON_PII_TEMPLATES = (
    *(
        "%.#.#",
        "%.##.%##.%###",
        "3##.4##.%#.%",
        "%.#.#.#.#",
        "1#:##:##",
        "20##-0%-1# 1#:##",
        "19##-20##",
    ),
    *(
        "%## ### ###.##",
        "978-#-###-#####-#",
        "%# ## %## # %### ## %",
        "%.########",
        "#####-####",
        "17########",
    ),
    *(
        "* at *.* * dot *",
        "*@*",
        "https://*.com/*/*",
        "*_*_*_*",
        "*-*-*-*-20##",
        "*/*/*/*",
    ),
    *("*: **", "* = **", "*=*####", "<your_*_here>", "******"),
)


def generate_labelled_texts(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and its PII ``spans``. The output is deterministic for a given ``seed``."""

    def generate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (_generate_example(Random(f"{seed} {row_id}")) for (row_id,) in rows)

    return tasks.map_rows(spark.range(count), generate_partition, LABELLED_SCHEMA)


def _generate_example(rng: Random) -> tuple[str, list[tuple]]:
    kind = rng.choice(KINDS)
    is_pii = rng.random() < 0.5
    if is_pii:
        template = rng.choice(_UNAMBIGUOUS_TEMPLATES[kind] + _AMBIGUOUS_TEMPLATES[kind])
        value = (
            _fix_check_digits(kind, _fill_template(template, rng))
            if template in _UNAMBIGUOUS_TEMPLATES[kind]
            else _fill_template(template, rng)
        )
        cues = (
            CUES[kind]
            if template in _AMBIGUOUS_TEMPLATES[kind] or rng.random() < 0.4
            else ""
        )
    else:
        value, cues = _generate_hard_negative(kind, rng)
    separator = rng.choice([" ", " ", ": ", " is ", " number ", "=", ' = "', '": "'])
    prefix = filler.words(rng, 0, 10) + rng.choice([" ", ". ", "\n", " (", ", "])
    prefix += (
        rng.choice([str.lower, str.capitalize, str.upper])(rng.choice(cues.split()))
        + separator
        if cues
        else ""
    )
    text = prefix + value + '"' * prefix.endswith('"')
    spans = [(kind, len(prefix), len(prefix) + len(value))] * is_pii
    # Simulate records with adjacent values, where the digits of one value run into the next.
    while is_pii and template in _UNAMBIGUOUS_TEMPLATES[kind] and rng.random() < 0.35:
        next_kind = rng.choice(("ip", "card", "phone"))
        value = _fix_check_digits(
            next_kind,
            _fill_template(rng.choice(_UNAMBIGUOUS_TEMPLATES[next_kind]), rng),
        )
        text += f" {value}"
        spans.append((next_kind, len(text) - len(value), len(text)))
    while not is_pii and rng.random() < 0.25:
        text += " " + _generate_hard_negative(kind, rng)[0]
    return (
        text + rng.choice([" ", " ", ". ", ", ", "\n"]) + filler.words(rng, 0, 10),
        spans,
    )


def _generate_hard_negative(kind: str, rng: Random) -> tuple[str, str]:
    """Return a non-PII value that resembles PII, and the cue words that may precede it."""
    draw = rng.random()
    if draw < 0.1:
        # Documentation mentions passwords and keys without exposing real secrets.
        return (
            rng.choice(
                [
                    "required",
                    "string",
                    "<password>",
                    "${API_KEY}",
                    "getenv()",
                    "xxxxxxxx",
                ]
            ),
            CUES["secret"],
        )
    if draw < 0.2:
        long_word = _fill_template("*****", rng)
        identifier = str(uuid.UUID(int=rng.getrandbits(128)))
        return rng.choice([long_word.upper(), long_word.title() * 2, identifier]), ""
    templates = (
        _AMBIGUOUS_TEMPLATES[kind]
        if draw < 0.75 and _AMBIGUOUS_TEMPLATES[kind]
        else _NON_PII_TEMPLATES
    )
    return _fill_template(rng.choice(templates), rng), NON_PII_CUES * (
        rng.random() < 0.5
    )


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "*":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _fix_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
        if kind == "iban"
        else value
    )
