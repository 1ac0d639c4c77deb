"""Span classifier training data for users without annotated texts. All values are synthetic."""

from __future__ import annotations

import string
from random import Random

from daybook.llm.pii_candidates import CUES, NON_PII_CUES, KEY_PREFIXES
from daybook.llm.pii_rules import KINDS, Span, iban_remainder, passes_luhn

Example = tuple[str, list[Span]]

# Each placeholder in a template is replaced with one random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

_WORD_TEMPLATES = tuple("?" * size + " " for size in range(2, 10))
_CELL_TEMPLATES = ("# ", "## ", "### ")

# Unambiguous templates are PII by format alone; ambiguous ones are PII only after a context keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "????.##@?????#.com",
        "??é??@?ü????.de",
        "????? [at] ????? [dot] org",
        "????(at)??????.net",
    ),
    "ip": (
        "2001:db8:~~~~::~~~:~~~~",
        "2~~~" + ":~~~~" * 7,
        "fe80::~~~~:~~~:~~~~:~~~~",
        "2~~~:~~~::~",
    ),
    "card": (
        "4" + "#" * 15,
        "#" * 16,
        "4### #### #### ####",
        "51##-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        *(
            "+1 (###) ###-####",
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "1-%##-%##-####",
        ),
        *(
            "+49 %# ########",
            "+33 % ## ## ## ##",
            "0% ## ## ## ##",
            "+34 %## ### ###",
            "+44 %# #### ####",
        ),
    ),
    "iban": (
        "DE00" + "#" * 18,
        "DE00" + " ####" * 4 + " ##",
        "ES00" + " ####" * 5,
        "NL00^^^^" + "#" * 10,
    ),
    "ssn": ("1##-%#-%###", "4##-%#-%###", "7##-#%-###%"),
    "secret": ("AKIA" + "^" * 16, "ASIA" + "^" * 16) * 3
    + tuple(prefix + "*" * 32 for prefix in KEY_PREFIXES[2:]),
}
_AMBIGUOUS_TEMPLATES = {
    "card": ("4#" + " ##" * 7, "51" + "-##" * 7, "4" + " #" * 15),
    "phone": (
        *("%#########", "0%# #######", "0%##/######", "%## ### ###", "%##-####"),
        *("00 %# % ## ## ## ##", "0 %## ## ## ## ## #", "%" + " #" * 9),
    ),
    "ssn": ("1##%#%###", "5## %# %###", "2 # # % # % # # #"),
    "secret": (
        *(char * size for char in "~*" for size in (8, 12, 18, 24, 32, 40, 64)),
        "??????##",
        "^?????#!",
    ),
}
_SECRET_ASSIGNMENT_TEMPLATES = (
    "password={}",
    "Password: {}",
    "pwd={};",
    'token = "{}"',
    '"api_key": "{}"',
    "Bearer {}",
)
_NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/2#/20##",
        "19##-20##",
        "20##-0%-1# 1#:3#:0#",
        "1#:4#:5#",
        "%.#.##.####",
    ),
    *(
        "% ### ###",
        "%#.###.###",
        "%####.##",
        "-%#.######",
        "## ## ### ## ####",
        "#### #### ###",
        "19## 19## 20## 20##",
    ),
    *("%#.0% %#.## %#.## %#.##", "#.0% %#.0% ##.## ##.## #.##"),
    *(
        "978-#-###-#####-#",
        "#####-####",
        "%##-#######-#######",
        *("#" * size for size in (7, 8, 9, 10, 13, 16, 18)),
    ),
    *(
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
        "^^##" + "#" * 16,
        "~~:~~:~~:~~:~~:~~",
    ),
    *(
        "https://?????.com/20##/?????-???-??????",
        "????_??????_v#_????????",
        "?????=???????",
        "????: ????????",
    ),
    *(
        "?????@#.#.#",
        "???? @??????",
        "???::????",
        'id = "' + "~" * 24 + '"',
        "password: required",
        "token: missing",
    ),
)


def generate_synthetic_examples(count: int = 6_000, seed: int = 0) -> list[Example]:
    """Generate texts with their ground-truth spans.

    Each text mixes random words or numbers with PII and hard negatives, which are sometimes adjacent.
    """
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: Random) -> Example:
    text = ""
    spans = []
    filler_templates = _CELL_TEMPLATES if rng.random() < 0.15 else _WORD_TEMPLATES
    for _ in range(3):
        text += _fill_template(
            "".join(rng.choices(filler_templates, k=rng.choice((0, 1, 2, 4)))), rng
        )
        kind, context_template, value = (
            _generate_pii(rng) if rng.random() < 0.5 else _generate_non_pii(rng)
        )
        if kind:
            start = len(text) + context_template.index("{}")
            spans.append(Span(kind, start, start + len(value)))
        text += context_template.format(value) + rng.choice(
            (" ", " ", " ", ", ", "\n", " " if kind == "secret" else ". ")
        )
    return text, spans


def _generate_pii(rng: Random) -> tuple[str, str, str]:
    kind = rng.choice((*KINDS, "phone", "secret"))
    cue_template = (
        rng.choice(_SECRET_ASSIGNMENT_TEMPLATES)
        if kind == "secret"
        else _random_cue_template(CUES[kind], rng)
    )
    if kind in _AMBIGUOUS_TEMPLATES and rng.random() < 0.45:
        return (
            kind,
            cue_template,
            _fill_template(rng.choice(_AMBIGUOUS_TEMPLATES[kind]), rng),
        )
    value = _fill_template(rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), rng)
    if kind == "card":
        digits = "".join(filter(str.isdigit, value))[:-1]
        value = value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        )
    return kind, rng.choice((cue_template, "{}", "{}")), value


def _generate_non_pii(rng: Random) -> tuple[None, str, str]:
    return (
        None,
        rng.choice((_random_cue_template(NON_PII_CUES, rng), "{}", "{}")),
        _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
    )


def _random_cue_template(cues: tuple[str, ...], rng: Random) -> str:
    return rng.choice(cues).capitalize() + rng.choice(
        (" {}", ": {}", " no. {}", " is {}")
    )


def _fill_template(template: str, rng: Random) -> str:
    return "".join(
        rng.choice(_ALPHABETS[char]) if char in _ALPHABETS else char
        for char in template
    )
