"""Generate synthetic PII and hard negatives to augment the tagger's training data.

A pattern-labeled corpus only covers formats that the patterns recognize. These examples add others:
obfuscated addresses, national phone numbers, IPv6, unusually grouped card numbers, and secrets.
"""

import re
import string
from random import Random

from worktrail.llm.pii.patterns import KINDS, luhn_remainder

# Placeholders: <w> is a word, <o> an octet (0-255), and <d4> four characters from alphabet d.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "b": string.ascii_letters + string.digits * 2,
}
_TEMPLATES = {
    "email": (
        "<w>@<w>.com",
        "<w>.<w>@<w>.<w>.org",
        "<w><d2>@<w>.de",
        "<w> [at] <w> [dot] com",
        "<w>.<w>[at]<w>.net",
        "<w>(at)<w>(dot)org",
        "<w>_<d2> (at) <w>.fr",
    ),
    "ip": (
        "<o>.<o>.<o>.<o>",
        "<o>[.]<o>[.]<o>[.]<o>",
        "<x4>:<x4>:<x4>:<x4>:<x4>:<x4>:<x4>:<x4>",
        "2001:<x3>::<x4>:<x3>:<x4>",
    ),
    "card": (
        "<n1><d14>",
        "<d4> <d4> <d4> <d3>",
        "<d4>-<d4>-<d4>-<d3>",
        "<d4>.<d4>.<d4>.<d3>",
    ),
    "phone": (
        "+1 (<d3>) <d3>-<d4>",
        "+<n1><d1> <d2> <d4> <d4>",
        "(<n1><d2>) <d3>-<d4>",
        "<n1><d2>-<d3>-<d4>",
        "0<d1> <d2> <d2> <d2> <d2>",
        "0<d3>/<d7>",
        "0<d2> <d4> <d4>",
    ),
    "secret": ("<x32>", "<x40>", "<X40>", "<b24>", "<b36>", "sk_<b32>"),
    None: (
        "<o>",
        "19<d2>",
        "20<d2>-0<n1>-1<d1>",
        "20<d2>-0<n1>-1<d1> 1<d1>:<d2>:<d2>",
        "<d2>.0<n1>.20<d2>",
        "19<d2>-20<d2>",
        "$<o>,<d3>,<d3>.<d2>",
        "<o> <o> <o> <o>",
        "version <d1>.<d1>.<o>",
        "@<w>",
        "www.<w>.com/<w>",
        "(<w>) [<o>]",
        '<w> = "<w>"',
    ),
}
_CONTEXTS = (("", ""), ("", ""), ("", ""), ("", "."), ("", ","), ('"', '"'), ("<", ">"))
_SECRET_CONTEXTS = (
    ('token = "', '"'),
    ("API_KEY=", ""),
    ("secret: '", "'"),
    ("Bearer ", ""),
)


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1] == "w":
            return rng.choice(words)
        if match[1] == "o":
            return str(rng.randrange(256))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))

    return re.sub(r"<(\w)(\d*)>", fill_placeholder, template)


def generate_example(words: list[str], rng: Random) -> tuple[str, str, str, str | None]:
    """Return a random ``(prefix, example, suffix, kind)``; ``kind`` is ``None`` for negatives."""
    kind = rng.choice([*KINDS, "email", None, None])
    example = _fill_template(rng.choice(_TEMPLATES[kind]), words, rng)
    if kind == "card":
        example += str(
            -luhn_remainder([*map(int, filter(str.isdigit, example)), 0]) % 10
        )
    prefix, suffix = rng.choice(_SECRET_CONTEXTS if kind == "secret" else _CONTEXTS)
    return prefix, example, suffix, kind
