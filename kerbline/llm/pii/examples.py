"""Synthetic training examples for bootstrapping a model when no annotated text is available."""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.pii.patterns import luhn_remainder

# Format placeholders: each expands to a random character from its alphabet.
# The additional placeholder "!" expands to a Luhn check digit.
_ALPHABETS = {
    "#": digits,
    "&": digits[2:],
    "~": ascii_lowercase,
    "^": ascii_uppercase + digits[2:8],
    "%": digits + "abcdef",
    "*": ascii_letters + digits,
}

_PROSE_PREFIXES = "|and |it was |of the |see also "
_NUMERIC_PREFIXES = "&#############  |+1 (&##) &##-#### |&#.#.##.1## "
_CONTACT_PREFIXES = "tel. |phone: |call me |mobile |fax |contact "
_SECRET_PREFIXES = (
    'password=|password: |token = "|api_key=|secret: |pwd=|key = "|Bearer '
)
_NON_PII_PREFIXES = (
    "order |invoice no. |serial |ref: |total |id=|time=|build |commit |checksum: "
)

# Each template is (PII kind, prefixes, value formats). An empty kind marks a hard negative.
_TEMPLATES = (
    (
        "email",
        f"{_PROSE_PREFIXES}|mail |write to ",
        "~~~~.##@~~~~#.~~~~~.com|~~~~~ @ ~~~~~~.org",
    ),
    (
        "email",
        f"{_PROSE_PREFIXES}|mail |write to ",
        "~~~~ [at] ~~~~ [dot] ~~|~~~.~~(at)~~~~~.net",
    ),
    (
        "email",
        "mail |write to |email: |contact ",
        "~~~~~ at ~~~~~~ dot com|~~~ at ~~~~.edu",
    ),
    (
        "",
        _PROSE_PREFIXES,
        "look at ~~~~~~.com|~~~~ at #.##|~~~~~ at ~~~~~.~~~~|~~~ at ~~~~~.##",
    ),
    (
        "ip",
        _PROSE_PREFIXES,
        "2%%%:%%%:%%%%:%%%%:%%%:%%%%:%%%%:%%%%|2%%%:%%%::%%%%:%|fe80::%%%%:%%%:%%%%",
    ),
    ("", _PROSE_PREFIXES, "1#:3#:4#|#:##:##|#:#:#|0#:1#:2#:1#"),
    (
        "card",
        f"{_PROSE_PREFIXES}|{_NUMERIC_PREFIXES}|card |visa ",
        "4##############!|5###.####.####.###!",
    ),
    (
        "card",
        f"{_PROSE_PREFIXES}|card no. ",
        "4### #### #### ###!|5###-####-####-###!|37############!",
    ),
    (
        "",
        f"{_PROSE_PREFIXES}|{_NON_PII_PREFIXES}",
        "1###############|19## 19## 20## 20##|####-####-####-####",
    ),
    (
        "phone",
        f"{_PROSE_PREFIXES}|{_CONTACT_PREFIXES}",
        "(&##) &##-####|&##-&##-####|&##.&##.####|0## #### ####",
    ),
    (
        "phone",
        f"{_PROSE_PREFIXES}|{_NUMERIC_PREFIXES}|{_CONTACT_PREFIXES}",
        "+1 (&##) &##-####|+4# ## #### ####",
    ),
    ("phone", _CONTACT_PREFIXES, "&##&######|0#########|&## &## ####|0###/#######"),
    (
        "",
        f"{_PROSE_PREFIXES}|{_NON_PII_PREFIXES}",
        "1#########|&#######|&########|&## ### ###|19##-20##",
    ),
    ("", _PROSE_PREFIXES, "#.##########|##.#########|978-#-####-####-#|&#########"),
    ("ssn", f"{_PROSE_PREFIXES}|SSN: |social security number ", "###-##-####"),
    ("ssn", "SSN: |ssn |social security no. ", "#########|### ## ####"),
    (
        "secret",
        _SECRET_PREFIXES,
        "|".join(["%" * 18, "%" * 32, "%" * 40, "*" * 9 + "#", "*" * 24 + "#"]),
    ),
    (
        "secret",
        f"{_PROSE_PREFIXES}|{_SECRET_PREFIXES}",
        f"AKIA{'^' * 16}|ghp_{'*' * 36}|sk-{'*' * 32}",
    ),
    (
        "",
        f"{_PROSE_PREFIXES}|{_NON_PII_PREFIXES}",
        f"{'%' * 40}|{'%' * 32}|%%%%%%%%-%%%%-%%%%-%%%%-{'%' * 12}",
    ),
    (
        "",
        _PROSE_PREFIXES,
        f"{'^' * 20}|~~~~~/~~~~~~/20##/~~~~|~~~~~~_~~~~~_v#_~~~|{'~' * 16}#",
    ),
    (
        "",
        "note: |name=|width=|https:|title: ",
        "~~~~~~~~|####px|//~~~~~.org/~~~#|~~~~~~~~~~~~",
    ),
    ("", "password: |token: |the key: ", "required|missing|expired|~~~~~~"),
)
_SUFFIXES = '|.| and so on|, which|" | &############### is'


def generate_examples(spark: SparkSession, count: int = 12_000) -> DataFrame:
    """Generate ``count`` short texts, each with one synthetic value and labelled PII ``spans``."""
    templates = ", ".join(
        f"struct('{kind}' AS kind, '{prefixes}' AS leads, '{formats}' AS formats)"
        for kind, prefixes, formats in _TEMPLATES
    )
    remainder = luhn_remainder("regexp_replace(value, '[^0-9]', '') || '0'")
    span = "struct(length(lead) AS start, length(lead || value) AS end, kind)"
    return (
        spark.range(count)
        .selectExpr(
            "id",
            f"inline(slice(array({templates}), int(id % {len(_TEMPLATES)}) + 1, 1))",
        )
        .selectExpr(
            "kind",
            f"{_fill_template('leads', 1)} AS lead",
            f"{_fill_template('formats', 2)} AS value",
            f"{_fill_template(repr(_SUFFIXES), 3)} AS ending",
        )
        .selectExpr(
            f"lead || replace(value, '!', string((10 - {remainder}) % 10)) || ending AS text",
            f"filter(array({span}), span -> kind <> '') AS spans",
        )
    )


def _fill_template(choices: str, seed: int) -> str:
    """Build SQL that picks one of the ``|``-separated formats and fills its placeholders.

    The result is deterministic for a given row id and ``seed``.
    """

    def random_index_sql(position: str, num_options: int | str) -> str:
        return f"int(pmod(xxhash64(id, {seed}, {position}), {num_options}))"

    formats = f"split({choices}, '[|]')"
    format_chars = f"split({formats}[{random_index_sql('-1', f'size({formats})')}], '')"
    cases = " ".join(
        f"WHEN '{placeholder}' THEN substr('{alphabet}', {random_index_sql('n', len(alphabet))} + 1, 1)"
        for placeholder, alphabet in _ALPHABETS.items()
    )
    return f"array_join(transform({format_chars}, (sign, n) -> CASE sign {cases} ELSE sign END), '')"
