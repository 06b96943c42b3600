"""Regex patterns and SQL expressions for extracting PII spans and candidate features from a text.

Every pattern runs in linear time: quantifiers are bounded or possessive, and no match starts
inside a run of the characters that the pattern repeats.
"""

from __future__ import annotations

from kerbline.llm.expressions import exclusive_scan, let

KINDS = ("email", "ip", "card", "phone", "ssn", "secret")

_CONTEXT_CHARS = 24
_DIGITS = "regexp_replace(hit.value, '[^0-9]+', '')"


def luhn_remainder(digits: str) -> str:
    """Build SQL for the Luhn checksum of a non-empty digit string; zero means it is valid."""
    doubled = "int(digit) * 2 - if(int(digit) > 4, 9, 0)"
    weighted = f"(digit, n) -> if(n % 2 = 0, int(digit), {doubled})"
    terms = f"transform(split(reverse({digits}), ''), {weighted})"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10"


_IS_CARD = let(
    "digits",
    _DIGITS,
    f"if(length(digits) BETWEEN 12 AND 19, {luhn_remainder('digits')} = 0, false)",
)

# Maps each PII kind to a strict regex and a SQL predicate that validates its matches.
RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(hit.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": (r"[0-9](?:[ -]?[0-9])++", _IS_CARD),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15"),
}

# High-recall patterns: obfuscated emails, IPv6, grouped digits, long tokens and assigned values.
CANDIDATE_GENERATORS = (
    (
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?@ ?| ?[\[(]at[\])] ?| at )[\w-]{1,63}+"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}+){1,5}",
    ),
    ("ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"),
    ("card", r"\d(?<!\d\d)\d{3}([ ./-]?)\d{4}\1\d{4}\1\d{3,4}(?!\d)"),
    (
        "phone",
        r"(?=[+(\d])(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})"
        r"[ ./-]?\d{3,4}[ .-]?\d{3,4}(?!\w)",
    ),
    ("ssn", r"\d(?<!\w\d)\d\d([ -]?)\d\d\1\d{4}(?!\w)"),
    ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d|[A-Z]{20}\b)[\w+/-]{16,}+"),
    ("secret", r"(?<=[=:]|[=:][ \x22\x27]|[=:] [\x22\x27])[^\s\x22\x27=:,;]{6,}+"),
)


def _char_count_sql(char_class: str) -> str:
    return f"length(regexp_replace(hit.value, r'[^{char_class}]+', ''))"


def _context_cue_sql(keywords: str) -> str:
    return rf"hit.before RLIKE r'(?i)(?<![a-z])({keywords})(?: \w{{1,6}})?\W*$'"


FEATURE_LEVELS = 64
FEATURES = {
    "generator": "candidate.generator",
    "length": "length(hit.value)",
    "digits": _char_count_sql("0-9"),
    "capitals": _char_count_sql("A-Z"),
    "small_letters": _char_count_sql("a-z"),
    "spaces": _char_count_sql(" "),
    "dashes": _char_count_sql(r"\-"),
    "dots": _char_count_sql("."),
    "colons": _char_count_sql(":"),
    "slashes": _char_count_sql("/"),
    "brackets": _char_count_sql(r"()\[\]"),
    "has_country_code": "startswith(hit.value, '+')",
    "first_digit": f"coalesce(try_cast(left({_DIGITS}, 1) AS int), 10)",
    "passes_luhn": _IS_CARD,
    "has_key_prefix": "hit.value RLIKE '^(AKIA|ASIA|AIza|gh[opsu]_|sk[_-]|xox[abp]-)'",
    "has_common_domain": r"hit.value RLIKE r'(?i)\W(com|org|net|edu|gov|io|uk|de|fr|au)$'",
    "continues_number": r"hit.before RLIKE r'\d[.,/-]$' OR hit.after RLIKE r'^[.,/-]\d'",
    "beside_number": r"hit.before RLIKE r'\d $' OR hit.after RLIKE r'^ \d'",
    "contact_cue": _context_cue_sql(
        "tel|phone|call|mobile|cell|fax|contact|mail|email|write"
    ),
    "card_cue": _context_cue_sql("card|visa|mastercard|amex"),
    "identity_cue": _context_cue_sql("ssn|security|taxpayer"),
    "secret_cue": _context_cue_sql("password|passwd|pwd|secret|token|key|bearer"),
    "impersonal_cue": _context_cue_sql(
        "order|invoice|serial|isbn|commit|checksum|build|total|ref|time|id"
    ),
}


def rule_spans(text: str) -> str:
    """Build SQL for each rule's leftmost, non-overlapping matches that satisfy its predicate."""
    span_exprs = (
        f"""transform(filter({_regex_matches(text, pattern)}, hit -> {predicate}),
            hit -> struct(hit.start, hit.end, '{kind}' AS kind))"""
        for kind, (pattern, predicate) in RULES.items()
    )
    return f"concat({', '.join(span_exprs)})"


def candidate_spans(text: str) -> str:
    """Build SQL for candidate spans with ``start``, ``end``, ``kind`` and a ``features`` array."""
    candidate_exprs = (
        f"""transform({_regex_matches(text, pattern)},
            hit -> struct(hit, {generator_id} AS generator, '{kind}' AS kind))"""
        for generator_id, (kind, pattern) in enumerate(CANDIDATE_GENERATORS)
    )
    features = ", ".join(
        f"least(int({expr}), {FEATURE_LEVELS - 1})" for expr in FEATURES.values()
    )
    span_struct = (
        f"struct(hit.start, hit.end, candidate.kind, array({features}) AS features)"
    )
    span_expr = let("hit", "candidate.hit", span_struct)
    return f"transform(concat({', '.join(candidate_exprs)}), candidate -> {span_expr})"


def _regex_matches(text: str, pattern: str) -> str:
    """Build SQL for regex matches and their offsets, computed from match and gap lengths."""
    strides = "transform(found, (value, i) -> length(gaps[i]) + length(value))"
    match_structs = f"""transform({exclusive_scan(strides, "a + b")}, (passed, i) -> named_struct(
        'start', passed + length(gaps[i]),
        'end', passed + length(gaps[i]) + length(found[i]),
        'value', found[i],
        'before', right(gaps[i], {_CONTEXT_CHARS}),
        'after', left(gaps[i + 1], {_CONTEXT_CHARS})))"""
    non_empty_result = let("gaps", f"split({text}, r'{pattern}')", match_structs)
    matches = f"regexp_extract_all({text}, r'{pattern}', 0)"
    return let("found", matches, f"if(size(found) = 0, array(), {non_empty_result})")
