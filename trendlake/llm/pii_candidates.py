"""Find candidate PII spans and extract their format and context features.

Four strict patterns produce *base* spans, which are always redacted. High-recall finders generate additional
*candidates*, which may overlap and are mostly false positives; a model classifies those.
"""

import ipaddress
import math
import re
from collections import Counter, deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "secret")
# Context keywords for each PII kind, followed by keywords that indicate similar-looking non-PII values.
CUES = {
    "email": "contact correo courriel email mail reach write",
    "ip": "address client host ip login server",
    "card": "amex card carte credit karte mastercard payment tarjeta visa",
    "phone": "call cell contact fax mobile phone tel telefon telephone téléphone teléfono",
    "national_id": "insurance passport security social ssn taxpayer",
    "iban": "account bank compte cuenta iban konto transfer",
    "birth_date": "birth birthday born dob geboren nacido naissance née",
    "secret": "apikey auth authorization bearer credential key pass passwd password passwort pwd secret token",
}
NON_PII_CUES = (
    "build chapter checksum code commit digest figure hash id invoice isbn item md model order page part price "
    "published ref reference release revision section serial sha sku table ticket total tracking updated version"
)
_CUE_SETS = {
    kind: frozenset(words.split())
    for kind, words in (CUES | {"harmless": NON_PII_CUES}).items()
}
_CONTEXT_CHARS = 48
_DIGIT_GROUP = re.compile(r"(?:\+|\((?=[0-9]{1,5}\)))?([0-9]+)")
_MAX_GROUPS = 7
# Access key prefixes used by common services.
_KEY_PREFIX = re.compile(
    r"AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|[rs]k[-_]|xox[abps]-|eyJ|-----BEGIN"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_dotted_quad(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value.replace("[.]", "."))
    except ValueError:
        return False
    return True


def _make_regex_finder(
    kind: str, pattern: str, validator: Callable[[str], bool] = bool
) -> Callable[[str], Iterator[Span]]:
    """Build a finder that yields group 1 of each non-overlapping match, if it is non-empty and passes ``validator``."""
    compiled = re.compile(pattern)

    def find(text: str) -> Iterator[Span]:
        return (
            Span(kind, *match.span(1))
            for match in compiled.finditer(text)
            if match[1] and validator(match[1])
        )

    return find


def _find_numeric_spans(text: str) -> Iterator[Span]:
    """Yield a span for each sequence of adjacent digit groups and each kind that allows its digit count."""
    for run in re.finditer(r"[+(0-9](?:[ ()./-]{0,2}[0-9]){6,}+", text):
        recent_groups = deque(maxlen=_MAX_GROUPS)
        for group in _DIGIT_GROUP.finditer(text, *run.span()):
            recent_groups.appendleft((group.start(), len(group[1])))
            n_digits, end = 0, group.end()
            for start, size in recent_groups:
                n_digits += size
                for kind, min_digits, max_digits in (
                    ("phone", 7, 15),
                    ("card", 13, 19),
                    ("national_id", 9, 9),
                ):
                    if min_digits <= n_digits <= max_digits:
                        yield Span(kind, start, end)


_AT = r"(?:@| @ | ?[\[({](?i:at)[\])}] ?| (?i:at) )"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| (?i:dot) )"
_OBFUSCATED_EMAIL = rf"[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)+"
_NUMERIC_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}"
_WRITTEN_DATE = r"(?:[0-9]{1,2}\.? [^\W\d]{3,10}|[A-Z][a-z]{2,8} [0-9]{1,2},) [0-9]{4}"
# Each finder is paired with a cheap regex prefilter that has no false negatives, so few lines reach Python.
BASE_FINDERS = (
    # The second alternative consumes runs that cannot start an address, which keeps the search linear.
    (
        "@",
        _make_regex_finder(
            "email",
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        ),
    ),
    (
        r"[0-9]\.[0-9]+\.",
        _make_regex_finder("ip", r"(?<![0-9])([0-9]+(?:\.[0-9]+){3})", _is_dotted_quad),
    ),
    (
        "([0-9][ -]?){14}",
        _make_regex_finder("card", r"([0-9](?:[ -]?[0-9])++)", _is_card),
    ),
    (
        r"\+[0-9]",
        _make_regex_finder(
            "phone",
            r"(\+[0-9][ ().0-9-]+[0-9])",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ),
)
CANDIDATE_FINDERS = (
    (
        r"(?i)@|[\[({]at[\])}]|[ \[({]dot[ \])}]",
        _make_regex_finder("email", rf"(?<![\w.+-])({_OBFUSCATED_EMAIL})"),
    ),
    (
        r"[0-9]\[?\.\]?[0-9]+\[?\.",
        _make_regex_finder(
            "ip", r"(?<![0-9])([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})"
        ),
    ),
    (
        ":[0-9A-Fa-f]*:",
        _make_regex_finder(
            "ip", r"(?<![\w:])([0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})\b"
        ),
    ),
    ("([ ()./-]*[0-9]){6}", _find_numeric_spans),
    (
        "[A-Z]{2}[0-9]{2}",
        _make_regex_finder(
            "iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
        ),
    ),
    (
        "(19|20)[0-9]{2}",
        _make_regex_finder("birth_date", rf"\b({_NUMERIC_DATE}|{_WRITTEN_DATE})\b"),
    ),
    (
        "[:=]",
        _make_regex_finder(
            "secret",
            r"""(?<=[\w"'] [:=]|.[\w"'][:=]) ?["']?([^\s"',;]{5,}[^\s"',;.])""",
        ),
    ),
    (
        "[A-Z0-9_+/-][A-Za-z]*[A-Z0-9_+/-]",
        _make_regex_finder(
            "secret", r"([A-Za-z0-9_+/-]{16,}(?:\.[A-Za-z0-9_-]{16,})*={0,2})"
        ),
    ),
)


def find_spans(texts: pa.Array, finders) -> list[set[Span]]:
    """Return the distinct spans that ``finders`` match in each text."""
    spans_by_row = [set() for _ in range(len(texts))]
    for row, span in stream_spans(texts, finders):
        spans_by_row[row].add(span)
    return spans_by_row


def stream_spans(texts: pa.Array, finders) -> Iterator[tuple[int, Span]]:
    """Lazily yield ``(row index, span)`` pairs, possibly with duplicates. Matches never cross a line feed."""
    split = pc.split_pattern(texts, "\n")
    lines, rows = split.flatten(), split.value_parent_indices().to_numpy()
    line_lengths = pc.utf8_length(lines).to_numpy().astype(np.int64) + 1
    starts = np.cumsum(line_lengths) - line_lengths
    starts -= starts[np.searchsorted(rows, rows)]
    match_indices = pc.indices_nonzero(
        pc.match_substring_regex(
            lines, "|".join(f"({prefilter})" for prefilter, _ in finders)
        )
    )
    lines, rows, starts = (
        lines.take(match_indices),
        rows[match_indices].tolist(),
        starts[match_indices].tolist(),
    )
    for prefilter, finder in finders:
        for line_index in pc.indices_nonzero(
            pc.match_substring_regex(lines, prefilter)
        ).to_pylist():
            offset, spans = starts[line_index], finder(lines[line_index].as_py())
            yield from (
                (rows[line_index], Span(kind, offset + start, offset + end))
                for kind, start, end in spans
            )


# Standard format for each PII kind. Kind-specific validity checks are in _VALIDATORS.
_STANDARD_FORMATS = {
    "email": r".*[\W_][^\W\d_]{2,12}",
    "ip": r".*(?:\[\.\]|::|(?::\w+){7}).*",
    "card": r"[2-6][0-9]{3}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
    "phone": r"(?:\+?1[ -])?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
    r"|0[0-9](?:[ .][0-9]{2}){4}|(?:\(?0[0-9]{2,4}[)/ ]+|\+[0-9]{2,3} )[0-9]{3,4} ?[0-9]{3,4}",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "iban": r".{15,}",
    "birth_date": r".*(?:19[0-9]{2}|20[01][0-9]).*",
    "secret": r"(?=.*[0-9])(?=.*[A-Za-z])[^<>{}()]*",
}
# A span next to a complete card number, phone number or IP address is not treated as part of a longer number.
_COMPLETE_NUMBER_PATTERN = "|".join(
    [
        _STANDARD_FORMATS["card"],
        _STANDARD_FORMATS["phone"],
        r"[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}|\w+:[\w:]+",
    ]
)
_VALIDATORS = {
    "email": lambda value: bool(re.search(r"(?i)@|[\[({]at| dot ", value)),
    "ip": _is_ip_address,
    "card": lambda value: passes_luhn(extract_digits(value)),
    "phone": lambda value: value.startswith(("+", "00")),
    "national_id": lambda value: not re.match(
        "000|666|9|...00|.....0000", extract_digits(value)
    ),
    "iban": lambda value: iban_remainder(value) == 1,
    "birth_date": lambda value: all(
        0 < int(part) <= 31 for part in re.findall(r"\b[0-9]{1,2}\b", value)
    ),
    "secret": lambda value: bool(_KEY_PREFIX.match(value)),
}


def features(text: str, span: Span) -> list[float]:
    """Build a feature vector from the span's kind, format, adjacent characters and context words."""
    kind = span.kind
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    words_before, words_after = (
        re.findall(r"[^\W\d_]+", context.lower()) for context in (before, after)
    )
    char_frequencies = [count / len(value) for count in Counter(value).values()]

    def score_cue_proximity(words: list[str], cue_kind: str) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(words[:4], 1)
                if word in _CUE_SETS[cue_kind]
            ),
            0,
        )

    pii_score = score_cue_proximity(words_before[::-1], kind)
    non_pii_score = score_cue_proximity(words_before[::-1], "harmless")
    is_standard_format = bool(re.fullmatch(_STANDARD_FORMATS[kind], value))
    is_valid = _VALIDATORS[kind](value)
    continues_left = bool(re.search(r"(?:[\w+]|[0-9][ ()./:-]{1,2})\Z", before[-3:]))
    continues_right = bool(re.match(r"\w|[ ()./:-]{1,2}[0-9]", after))
    is_delimited = (
        not continues_left
        or bool(re.search(rf"(?<![0-9])(?:{_COMPLETE_NUMBER_PATTERN}) \Z", before))
    ) and (
        not continues_right
        or bool(re.match(rf" (?:{_COMPLETE_NUMBER_PATTERN})(?![0-9])", after))
    )
    return [
        float(feature)
        for feature in (
            *(kind == other for other in KINDS),
            len(value),
            len(extract_digits(value)),
            *(
                sum(map(predicate, value)) / len(value)
                for predicate in (str.isdigit, str.isupper, str.islower)
            ),
            len(re.findall(r"[\W_]+", value)),
            -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
            is_standard_format,
            is_valid,
            is_standard_format and is_valid,
            continues_left,
            continues_right,
            continues_left or continues_right,
            is_delimited,
            is_standard_format and is_valid and is_delimited,
            before.rstrip("\"' ").endswith(("=", ":")),
            pii_score,
            non_pii_score,
            pii_score - non_pii_score,
            score_cue_proximity(words_after, kind),
        )
    ]
