"""Generate synthetic PII values and non-PII lookalikes from random templates.

Templates come from small grammars rather than fixed lists, so there are too many for a tagger to
memorize. Placeholders: # is a digit, ! a nonzero digit, C a Luhn check digit, D a day or month, Y a
year, N a number up to 255, H a few hex digits, W a word, X a long hex number and K a random key.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from random import Random

from stockscope.llm.pii_patterns import luhn_remainder

# Context words that often precede each kind of value; the None key is for non-PII values.
CUES = {
    "email": ("mail", "email", "contact", "write to"),
    "ip": ("ip", "host", "address", "from"),
    "card": ("card", "visa", "paid with"),
    "phone": (
        "tel",
        "phone",
        "call",
        "fax",
        "mobile",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "tax id", "cpf"),
    "secret": (
        "token",
        "secret",
        "password",
        "key",
        "bearer",
        "auth",
        "passwd",
        "credential",
    ),
    None: (
        "order",
        "invoice",
        "isbn",
        "version",
        "commit",
        "sha256",
        "md5",
        "checksum",
        "id",
    ),
}

_NON_PII_TEMPLATES = (
    *(
        "$!,###.##",
        "!#%",
        "D:D",
        "D:D:D",
        "Y-Y",
        "Y Y Y",
        "(Y)",
        "(!##)",
        "[!]",
        "+!",
        "+!# ###",
    ),
    *(
        "N.N.N",
        "v!.##",
        "978-#-###-#####-#",
        "979 ## ### #### #",
        "9##.N.N.N",
        "N.N.3##.N",
    ),
    *(
        "[W]",
        "(W)",
        "@W",
        "W@W",
        "W.W",
        "W [W] W",
        "W (W) W",
        "W-W-W",
        "W::W",
        "|",
        "W:",
        "W_W",
    ),
    *(
        "https://W.W/W",
        "https://W.W/Y/D/W-W-W-!##",
        'W = "W"',
        "W at W",
        "W at W.W",
        "W dot W",
    ),
    *("W: W", "<W>", "W_W_W_Y", "HH-H-H-H-HHH", "W&&&", "W!!", "1############"),
)


def _random_digit_groups(draw: Random, n_digits: int) -> list[str]:
    """Split ``n_digits`` digit placeholders into two or more groups of at least two digits."""
    sizes = [draw.randint(2, 4)]
    while remaining := n_digits - sum(sizes):
        size = (
            remaining
            if remaining <= 3 or (remaining <= 8 and draw.random() < 0.2)
            else draw.randint(2, 4)
        )
        sizes.append(size - (remaining - size == 1))
    return ["#" * size for size in sizes]


def _phone_template(draw: Random) -> str:
    sep = draw.choice("  --.")
    prefix = draw.choice(["", "", "", "", f"1{sep}", "+! ", "+!# ", "00!# "])
    has_trunk = not prefix and draw.random() < 0.5
    area, *rest = _random_digit_groups(
        draw, draw.choice([9, 10]) if has_trunk or len(prefix) > 3 else 10
    )
    area = "0" * has_trunk + "!" + area[1 + (has_trunk and draw.random() < 0.2) :]
    if draw.random() < 0.3:
        return f"{prefix}({area}){draw.choice(['', ' ', ' ', sep])}{sep.join(rest)}"
    area_sep = draw.choice([sep] * 6 + [" ", "/", " / ", " - "])
    return prefix + area + area_sep + sep.join(rest)


def _card_template(draw: Random) -> str:
    sizes = draw.choice(
        [(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 3), (4, 4, 4, 2), (4, 4, 5)]
    )
    issuer = draw.choice("345")
    sep = draw.choice(["", " ", "-", "."])
    return issuer + sep.join("#" * n for n in sizes)[1:-1] + "C"


def _national_id_template(draw: Random) -> str:
    if draw.random() < 0.6:
        return draw.choice("-- .").join(["###", "##", "####"])
    return draw.choice(".. ").join(["###"] * 3) + draw.choice("--/") + "##"


def _ip_template(draw: Random) -> str:
    if draw.random() < 0.4:
        return draw.choice(["N.N.N.N", ":".join("H" * 8)])
    return "::".join(":".join("H" * draw.randint(1, 3)) for _ in range(2))


def _email_template(draw: Random) -> str:
    opening, closing = draw.choice(["[]", "()", "{}", "<>", "  "])
    padding = draw.choice(["", " "]) * (opening != " ")
    case = draw.choice([str.lower] * 3 + [str.upper])
    at, dot = (
        f"{padding}{opening}{case(word)}{closing}{padding}" for word in ("at", "dot")
    )
    at, dot = draw.choice(
        [("@", "."), (at, dot), (at, dot), (at, dot if opening == " " else ".")]
    )
    local_part = draw.choice(["W", "W", "W.W", "W##", "W_W"])
    return local_part + at + dot.join("W" * draw.choice([2, 2, 3]))


def _secret_template(draw: Random) -> str:
    return draw.choice(["", "", "", "W_", "W-", "W_W_"]) + draw.choice(
        ["X", "X", "K", "K", "K-K"]
    )


def _non_pii_template(draw: Random) -> str:
    sep = draw.choice(" -./")
    numbers = ("!" + "#" * draw.randrange(3) for _ in range(draw.randint(2, 4)))
    generated_templates = (
        "!" + "#" * draw.randrange(16),
        "!" + "#" * draw.randrange(4) + "." + "#" * draw.randint(1, 9),
        "!"
        + "#" * draw.randrange(3)
        + (draw.choice(" .,") + "###") * draw.randint(1, 3),
        sep.join(draw.choice(["YDD", "DDY"])) + draw.choice(["", "", " D:D"]),
        sep.join(_random_digit_groups(draw, draw.randint(6, 8))),
        sep.join(["####"] * 4),
        draw.choice([" ", ", ", " | "]).join(numbers),
        "X",
        draw.choice(['W = "X"', "W: X", "W=X", "W_X"]),
    )
    return draw.choice(draw.choice([generated_templates, _NON_PII_TEMPLATES]))


TEMPLATE_GENERATORS: dict[str | None, Callable[[Random], str]] = {
    "email": _email_template,
    "ip": _ip_template,
    "card": _card_template,
    "phone": _phone_template,
    "national_id": _national_id_template,
    "secret": _secret_template,
    None: _non_pii_template,
}


def fill_template(template: str, draw: Random) -> str:
    """Return the template with its placeholders replaced by random values."""

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(draw.choices(alphabet, k=draw.randint(min_length, max_length)))

    single_case_alphabets = [string.ascii_uppercase, string.ascii_lowercase]
    key_letters = draw.choice([string.ascii_letters] * 3 + single_case_alphabets)
    generators = {
        "#": lambda: draw.randrange(10),
        "!": lambda: draw.randint(1, 9),
        "C": lambda: 0,
        "D": lambda: f"{draw.randint(1, 12):02}",
        "Y": lambda: draw.randint(1950, 2030),
        "N": lambda: draw.randrange(256),
        "H": lambda: f"{draw.getrandbits(draw.choice([4, 8, 16, 16, 16])):x}",
        "W": lambda: random_string(string.ascii_lowercase, 2, 8),
        "X": lambda: random_string("0123456789abcdef", 24, 64),
        "K": lambda: random_string(key_letters + string.digits, 18, 48),
    }
    value = re.sub(
        "[#!CYNHWXK]|D(?!OT)", lambda match: str(generators[match[0]]()), template
    )
    if template.endswith("C"):
        return value[:-1] + str(-luhn_remainder(re.sub(r"\D", "", value).encode()) % 10)
    return value
