"""Template-generated training examples for the default PII tagger. All values are synthetic.

Each text mentions a PII value with a context cue, and may repeat it without one. Hard negatives
appear in the same templates but never with a cue, so only a skip edge can distinguish the two.
"""

import random
import re
import string
from collections.abc import Iterator

from oddbeat.llm.pii_patterns import Span

_TITLES = (
    "Mr.",
    "Mrs.",
    "Ms.",
    "Dr.",
    "Prof.",
    "Mr",
    "Mrs",
    "Dr",
    "Herr",
    "Frau",
    "Mme",
)
_CUE_TEMPLATES = {
    "name": (
        *(f"~ {title} {{}} ~." for title in _TITLES),
        "~ Madame {} ~.",
        "~ Monsieur {} ~.",
        "~ Señor {} ~.",
        "~ Señora {} ~.",
        "Dear {},\n~.",
        "My name is {}.",
        "Mein Name ist {}.",
        "Je m'appelle {}.",
        "Me llamo {}.",
        "Name: {}\n",
        "Author: {}\n",
        "Regards,\n{}\n",
        "Sincerely, {}.",
        "~ signed by {} ~.",
        "~ contact {} ~.",
    ),
    "secret": tuple(
        f"~ {key}{assignment} ~."
        for key in ("token", "password", "secret", "api_key")
        for assignment in (' = "{}"', "={}", ": {}", " is {}")
    ),
    "number": (
        "~ call {} ~.",
        "Call me at {}.",
        "Tel: {}\n",
        "Tel. {} ~.",
        "Phone: {}\n",
        "Fax: {}\n",
        "SSN: {}\n",
        "~ SSN {} ~.",
        "~ account number {} ~.",
        "~ passport number {} ~.",
    ),
}
_PLAIN_TEMPLATES = [
    f"{prefix}{{}}{suffix}"
    for prefix in (
        "",
        "",
        "",
        "~ ",
        "~ ",
        "~ ",
        "~, ",
        "~,\n",
        "~: ",
        "~ (",
        '~ "',
        '~ = "',
        "~=",
    )
    for suffix in (" ~.", " ~.", " ~.", ".", ", ~.", "\n", ") ~.", '" ~.')
]
# Includes the final words of some cues, which do not indicate PII on their own.
_COMMON_WORDS = "the of and to a in that was for with de la der und is ist by at number"
_NUMBER_FORMATS = (
    "###-###-####",
    "### ### ####",
    "###.###.####",
    "###-##-####",
    "#########",
)
_OTHER_NUMBER_FORMATS = (
    "####",
    "##",
    "#.#",
    "####-##-##",
    "v# x##",
    "#" * 16,
    "###.###.###.###",
)


def generate_seed_examples(
    count: int = 2000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic texts with their annotated name, secret and number spans."""
    filler = _TemplateFiller(seed)
    for _ in range(count):
        yield filler.example()


class _TemplateFiller(random.Random):
    """Fills templates by replacing ``~`` with random words and ``{}`` with a value."""

    def example(self) -> tuple[str, list[Span]]:
        mentions = [
            (self.choice(_PLAIN_TEMPLATES), self._look_alike(), None) for _ in range(4)
        ]
        kind = self.choices(
            list(_CUE_TEMPLATES), [len(cues) for cues in _CUE_TEMPLATES.values()]
        )[0]
        value = self._value(kind)
        mentions.append((self.choice(_CUE_TEMPLATES[kind]), value, kind))
        variants = {
            "name": (value.upper(), *value.split()),
            "number": re.split(r"\D", value)[-1:],
        }
        repeats = self.choices(
            (value, *variants.get(kind, ())), k=self.choice((0, 0, 1, 2))
        )
        mentions += [
            (self.choice(_PLAIN_TEMPLATES), variant, kind) for variant in repeats
        ]
        self.shuffle(mentions)

        text, spans = "", []
        for template, value, kind in mentions:
            prefix, suffix = (self._filled(part) for part in template.split("{}"))
            text += prefix[:1].upper() + prefix[1:]
            spans += [Span(kind, len(text), len(text) + len(value))] if kind else []
            text += (
                value + suffix + ("" if suffix.endswith("\n") else self.choice("  \n"))
            )
        return text, spans

    def _value(self, kind: str) -> str:
        if kind == "name":
            parts = [self._word().title() for _ in range(self.choice((1, 2, 2)))]
            return self.choice("    -").join(parts)
        if kind == "secret":
            alphabet = self.choice(
                ("abcdef", string.ascii_letters, string.ascii_uppercase)
            )
            return "".join(
                self.choices(alphabet + string.digits * 2, k=self.randint(12, 40))
            )
        return self._digits(self.choice(_NUMBER_FORMATS))

    def _look_alike(self) -> str:
        name = self._value("name")
        heading = " ".join(self._word() for _ in range(3))
        numbers = (self._digits(fmt) for fmt in self.sample(_OTHER_NUMBER_FORMATS, 2))
        words = name, name, name.upper(), heading.title(), heading.upper(), name[0]
        return self.choice((*words, self._value("secret"), *numbers))

    def _filled(self, template: str) -> str:
        first, *rest = template.split("~")
        return first + "".join(self._phrase() + part for part in rest)

    def _phrase(self) -> str:
        words = [*self.sample(_COMMON_WORDS.split(), 2), self._word(), self._word()]
        return " ".join(self.sample(words, self.randint(2, 4)))

    def _word(self) -> str:
        syllables = range(self.randint(2, 4))
        return "".join(
            self.choice("bdfgklmnprstvz") + self.choice("aeiou") for _ in syllables
        )

    def _digits(self, fmt: str) -> str:
        return "".join(
            self.choice(string.digits) if char == "#" else char for char in fmt
        )
