"""Synthetic PII training data, built by injecting fake values into unlabelled corpus passages.

The values include formats that the regex patterns miss, as well as unlabelled hard negatives, so
the tagger learns PII span boundaries on in-domain text. All injected values are synthetic.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from staysift.llm.pii_patterns import Span, find_pattern_spans

# Value templates by PII kind. {d4} is four digits, {b} an integer below 256, {h8} eight hex digits,
# {a8} eight alphanumerics, {u8} eight uppercase alphanumerics, {w} a word, {t} a top-level domain.
PII_TEMPLATES = {
    "email": (
        "{w}@{w}.{t}",
        "{w}.{w}@{w}.{t}",
        "{w}_{w}{d2}@{w}-{w}.{t}",
        "{w}.{d2}@{w}{d1}.{w}.{t}",
        "{w}[at]{w}[dot]{t}",
        "{w} [at] {w} [dot] {t}",
        "{w}.{w}(at){w}.{t}",
    ),
    "ip": (
        "{b}.{b}.{b}.{b}",
        "{h4}:{h4}:{h3}:{h4}:{h4}:{h2}:{h4}:{h4}",
        "{h4}:{h3}::{h4}:{h4}",
    ),
    "card": (
        "{d16}",
        "{d15}",
        "{d4} {d4} {d4} {d4}",
        "{d4}-{d4}-{d4}-{d4}",
        "{d4} {d6} {d5}",
    ),
    "phone": (
        "+{d1} ({d3}) {d3}-{d4}",
        "+{d2} {d2} {d4} {d4}",
        "+{d11}",
        "({d3}) {d3}-{d4}",
        "{d3}-{d3}-{d4}",
    ),
    "ssn": ("{d3}-{d2}-{d4}",),
    "secret": ("{h32}", "{h40}", "{a32}", "{a40}", "{u20}"),
}

# Common (prefix, suffix) pairs surrounding each kind of value.
CONTEXTS = {
    "email": (("mailto:", ""), ("<", ">"), ("Email: ", "")),
    "ip": (("host ", ""), ("[", "]")),
    "card": (("card no. ", ""),),
    "phone": (("Tel: ", ""), ("call ", "")),
    "ssn": (("SSN ", ""),),
    "secret": (
        ('token = "', '"'),
        ("api_key=", ""),
        ("password: '", "'"),
        ("Bearer ", ""),
    ),
}

# Non-PII values such as numbers, dates, versions and URLs.
HARD_NEGATIVE_TEMPLATES = (
    *(
        "{d1}",
        "{d2}",
        "{d3}",
        "{d4}",
        "{d5}",
        "{d7}",
        "{d1}.{d1}",
        "{d1}.{d4}",
        "{d2},{d3},{d3}",
    ),
    *(
        "${b}.{d2}",
        "{d2}%",
        "+{d2}",
        "({d4})",
        "[{d2}]",
        "{d2}th",
        "{b} {b}",
        "{b}-{b}",
    ),
    *("{d4}-{d4}", "{d4}-{d2}-{d2}", "{d2}/{d2}/{d4}", "{d2}.{d2}.{d4}", "{d2}:{d2}"),
    *(
        "{d2}:{d2}:{d2}",
        "version {d1}.{d1}",
        "v{d1}.{d2}.{d1}",
        "{u2} {u2}-{u2} {d1}.{d1}",
    ),
    *(
        "{u4}",
        "{w}{d2}",
        "#{h6}",
        "@{w}",
        "{w}.{t}",
        "https://www.{w}.{t}/{w}",
        "{w}_{w}",
    ),
    *(
        "{w}{w}{w}{w}",
        '{w} = "{w}"',
        "[{w}]",
        "{w}({w})",
        "{w}-{w}",
        "{w}: {w}",
        "{w}'s",
    ),
    *("{w}/{w}.{w}", "<{w}>", "{w}; {w}?"),
)

_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z])([0-9]*)\}")
_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "a": string.ascii_letters + string.digits,
    "u": string.ascii_uppercase + string.digits,
}
_DOMAIN_SUFFIXES = ("com", "org", "net", "io", "de", "fr", "es", "co.uk")


def generate_labelled_examples(
    passages: Sequence[str], n_examples: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``n_examples`` (text, spans) pairs, also labelling pattern matches in passages."""
    rng = random.Random(seed)
    word_lists = [
        words for passage in passages if len(words := passage.split(" ")[1:-1]) > 0
    ]

    def sample_filler_text() -> str:
        if word_lists and rng.random() < 0.8:
            words = rng.choice(word_lists)
            start = rng.randrange(len(words))
            return " ".join(words[start : start + rng.randint(1, 12)])
        apply_case = rng.choice((str.lower, str.lower, str.title, str.upper))
        letters = string.ascii_lowercase + rng.choice(("", "", "aeiou", "é", "é" * 200))
        return apply_case(
            " ".join(_word(rng, letters) for _ in range(rng.randint(1, 8)))
        )

    examples = []
    for _ in range(n_examples):
        text, spans = "", []
        for _ in range(rng.randint(1, 8)):
            if rng.random() < 0.9:
                filler = sample_filler_text()
                offset = len(text)
                spans += [
                    Span(kind, offset + a, offset + b)
                    for kind, a, b in find_pattern_spans(filler)
                ]
                text += filler + rng.choice("    \n")
            if rng.random() < 0.5:
                text += _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng)
            else:
                kind = rng.choice(list(PII_TEMPLATES))
                prefix, suffix = (
                    rng.choice(CONTEXTS[kind]) if rng.random() < 0.4 else ("", "")
                )
                start, value = len(text + prefix), _fill_template(
                    rng.choice(PII_TEMPLATES[kind]), rng
                )
                spans.append(Span(kind, start, start + len(value)))
                text += prefix + value + suffix
            noise = rng.choice(string.punctuation) * rng.randint(1, 3)
            text += rng.choice(("", "", "", ".", ",", noise)) + rng.choice("    \n")
        examples.append((text[:-1], spans))
    return examples


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_value(placeholder: re.Match) -> str:
        if placeholder[1] == "b":
            return str(rng.randrange(256))
        if placeholder[1] == "t":
            return rng.choice(_DOMAIN_SUFFIXES)
        if placeholder[1] == "w":
            return _word(rng, string.ascii_lowercase + "aeiounrst" * 3)
        return "".join(rng.choices(_ALPHABETS[placeholder[1]], k=int(placeholder[2])))

    return _PLACEHOLDER_PATTERN.sub(generate_value, template)


def _word(rng: random.Random, letters: str) -> str:
    return "".join(rng.choices(letters, k=rng.randint(2, 9)))
