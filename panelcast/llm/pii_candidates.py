"""Spark SQL expressions for PII candidate generation and feature extraction.

The regexes use possessive quantifiers and only match from the start of a run of their characters.
They therefore run in linear time without recursion, even on a text that is one long run of digits.
"""

from dataclasses import dataclass

from panelcast.llm.spans import let, find_matches

CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex that matches candidate spans, and a SQL predicate that validates ``hit.value``.

    Matches from a ``strict`` generator are treated as PII if well-formed and dropped otherwise.
    For other generators, the validation result is just one of the model's features.
    """

    kind: str
    pattern: str
    well_formed: str = "true"
    strict: bool = False


_DIGITS = "regexp_replace(hit.value, '[^0-9]', '')"


def _passes_luhn(min_digits: int, max_digits: int) -> str:
    digit = "(ascii(substring(digits, -place, 1)) - 48)"
    checksum = f"""aggregate(sequence(1, length(digits)), 0, (total, place) ->
        total + IF(place % 2 = 1, {digit}, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{digit}]))"""
    predicate = f"IF(length(digits) BETWEEN {min_digits} AND {max_digits}, {checksum} % 10 = 0, false)"
    return let(predicate, digits=_DIGITS)


_PASSES_MOD_97 = let(
    """aggregate(split(concat(substring(plain, 5), left(plain, 4)), ''), 0, (rest, sign) ->
        IF(sign <= '9', rest * 10 + ascii(sign) - 48, rest * 100 + ascii(sign) - 55) % 97) = 1""",
    plain="replace(hit.value, ' ', '')",
)

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        strict=True,
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(hit.value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
        strict=True,
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9])++", _passes_luhn(16, 19), strict=True
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 8 AND 15",
        strict=True,
    ),
    CandidateGenerator(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    CandidateGenerator(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
        "contains(hit.value, '::') OR regexp_count(hit.value, ':') = 7",
    ),
    CandidateGenerator(
        "card_like",
        r"[0-9](?<![0-9]{2})[0-9]{3}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}|[0-9]{6}\1[0-9]{4,5})"
        r"(?![0-9])",
        _passes_luhn(13, 16),
    ),
    CandidateGenerator(
        "local_phone",
        r"(?:\([0-9]{2,5}\) ?|[0-9](?<![0-9]{2})[0-9]{1,4}[ ./-])[0-9]{2,8}+"
        r"(?:[ .-][0-9]{2,4}+){0,3}+(?![0-9])",
        f"{_DIGITS} RLIKE '^([2-9][0-9]{{9}}|0[1-9][0-9]{{7,9}})$'",
    ),
    CandidateGenerator(
        "national_id",
        r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        f"NOT {_DIGITS} RLIKE '^(000|666|9|...00)|0000$'",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?",
        _PASSES_MOD_97,
    ),
)

# Prefilter: every generator requires one of these characters, so other texts are scanned only once.
_TRIGGERS = "[0-9@:(\\\\[]"

# Context keywords that precede PII or non-PII numbers, and units that follow non-PII numbers.
_PERSONAL_CUES = (
    "call|phone|tel|mobile|cell|fax|contact|reach|mail|email|write|card|visa|amex|pay|paid|ssn|"
    "social|taxpayer|iban|account|transfer|ip|address|host|client|login"
)
_IMPERSONAL_CUES = (
    "version|release|build|order|invoice|ticket|isbn|serial|part|model|item|sku|tracking|page|"
    "pages|section|date|dated|total|price|score|sum|timestamp|ratio|years|reference"
)
_UNITS = "%|€|(kg|km|ms|mb|gb|usd|eur|units|items|bytes|people|points)(?![a-z])"


def _has_cue(keywords: str) -> str:
    return f"lower(hit.before) RLIKE '(?<![a-z])({keywords})(?![a-z])[^0-9]*$'"


FEATURES = {
    **{f"is_{g.kind}": f"hit.kind = '{g.kind}'" for g in GENERATORS},
    "well_formed": "hit.well_formed",
    "length": "length(hit.value)",
    "digits": f"length({_DIGITS})",
    "digit_groups": "regexp_count(hit.value, '[0-9]+')",
    "first_group": "length(regexp_extract(hit.value, '[0-9]+', 0))",
    "first_digit": f"greatest(ascii({_DIGITS}) - 47, 0)",
    "has_bracket": "contains(hit.value, '(')",
    "has_dot": "contains(hit.value, '.')",
    "has_dash": "contains(hit.value, '-')",
    "has_space": "contains(hit.value, ' ')",
    "has_year": "hit.value RLIKE '(?<![0-9])(19|20)[0-9]{2}(?![0-9])'",
    "personal_cue": _has_cue(_PERSONAL_CUES),
    "impersonal_cue": _has_cue(_IMPERSONAL_CUES),
    "joined_before": "hit.before RLIKE '([A-Za-z#$/_-]|[0-9][ .,])\\\\z'",
    "joined_after": "hit.after RLIKE '^([A-Za-z/_-]|[ .,][0-9])'",
    "unit_after": f"lower(hit.after) RLIKE '^ ?({_UNITS})'",
}
MAX_FEATURE_VALUE = 63

# Feature vector of the candidate ``hit``, as integers capped at MAX_FEATURE_VALUE.
FEATURE_VALUES = "array({})".format(
    ", ".join(
        f"least(CAST({sql} AS INT), {MAX_FEATURE_VALUE})" for sql in FEATURES.values()
    )
)


def candidates(text: str) -> str:
    """Build SQL for all candidate spans in a text. Spans from different generators may overlap."""
    arrays_sql = ", ".join(
        _find_candidates(text, generator) for generator in GENERATORS
    )
    return f"IF({text} RLIKE '{_TRIGGERS}', concat({arrays_sql}), array())"


def _find_candidates(text: str, generator: CandidateGenerator) -> str:
    matches_sql = f"""transform({find_matches(text, generator.pattern, CONTEXT_CHARS)}, hit -> named_struct(
        'kind', '{generator.kind}', 'start', hit.start, 'end', hit.end, 'value', hit.value,
        'before', hit.before, 'after', hit.after,
        'strict', {generator.strict}, 'well_formed', {generator.well_formed}))"""
    return (
        f"filter({matches_sql}, hit -> hit.well_formed)"
        if generator.strict
        else matches_sql
    )
