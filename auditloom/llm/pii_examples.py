"""Synthetic training data for the segment model: fake PII and hard negatives in real text.

No real PII is needed or learnt, and every span is correct by construction.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from auditloom.llm.pii_patterns import Span

# Template placeholders: # is a digit, H a hexadecimal digit, O an octet (0-255), W a word and T a
# top-level domain. Most of these formats are not matched by the standard regexes.
PII_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.W.T",
        "W.##@W#.W.T",
        "W_W##@W-W.T",
        "W @ W.T",
        "W[at]W.T",
        "W(at)W(dot)T",
        "W [at] W [dot] T",
        "W.W [at] W [dot] T",
        "W.W (at) W.T",
    ),
    "ip": (
        "O.O.O.O",
        "10.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2HHH:HHH:HHHH:H:HH:HHHH:HHH:HHHH",
        "2HHH:HHH::HHHH:HHH",
    ),
    "card": (
        "################",
        "4###############",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "(0##) #### ####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
}

# Numbers, dates, versions, codes and handles that resemble PII but are not.
HARD_NEGATIVE_TEMPLATES = (
    *("#" * length for length in (1, 2, 3, 4, 5, 6, 8, 10, 13, 22)),
    "#.#",
    "##.##",
    "#.#.#",
    "v#.##.#",
    "#.#.####.#",
    "9##.O.7##.O",
    "#.#.#.#.#.#",
    "#,###,###",
    "#.###.###",
    "$###.##",
    "##%",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "####-##-## ##:##:##",
    "##:##",
    "####-####",
    "###-###",
    "(####)",
    "[##]",
    "+##",
    "## ## ##",
    "# ### ###",
    "#### ####",
    "####, ####, ####, ####",
    "978-#-###-#####-#",
    "@W",
    "W @ ##",
    "W##",
    'W = "' + "H" * 40 + '"',
    "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
)

_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")

_OPENING_DELIMITERS = '("<[:='


def generate_synthetic_examples(
    snippets: Sequence[Sequence[str]], n_examples: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate `n_examples` lines and their PII spans, with context words from `snippets`."""
    rng = Random(seed)
    words = [word for snippet in snippets for word in snippet if word.isalpha()]
    generators = {
        "#": lambda: rng.choice(string.digits),
        "H": lambda: rng.choice("0123456789abcdef"),
        "O": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "W": lambda: rng.choice(words) if words else _generate_random_word(rng),
    }

    def sample_context() -> str:
        snippet = (
            rng.choice(snippets)
            if snippets
            else [_generate_random_word(rng) for _ in range(3)]
        )
        start = rng.randrange(len(snippet))
        return " ".join(snippet[start : start + rng.choice((0, 1, 2, 2, 3, 3))])

    examples = []
    for _ in range(n_examples):
        line, spans = sample_context(), []
        for _ in range(rng.choice((1, 1, 2))):
            kind = rng.choice([*PII_TEMPLATES, None, None, None])
            template = rng.choice(
                PII_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES
            )
            value = re.sub("[#HOTW]", lambda match: generators[match[0]](), template)
            line += " " + (
                rng.choice(_OPENING_DELIMITERS) if rng.random() < 0.1 else ""
            )
            if kind:
                spans.append(Span(kind, len(line), len(line) + len(value)))
            suffix = rng.choice(
                ("", "", "", ".", ",", rng.choice(string.punctuation[:15]))
            )
            line += f"{value}{suffix * rng.choice((1, 1, 3))} {sample_context()}"
        examples.append((line, spans))
    return examples


def _generate_random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
