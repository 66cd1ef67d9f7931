"""Finding personal data: patterns propose spans, checksums confirm them, and nearby words score them."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnecast.llm.columns import whole_text
from tonnecast.session import send_code_with_tasks

_SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"
_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_CONTEXT_WEIGHT = 0.3
_LETTERS = re.compile(r"[^\W\d_]+")

# Words that mark a number as something other than personal data.
_DOUBTING = frozenset(
    "version release build order invoice isbn serial tracking sku example sample dummy".split()
)

# The check letters of Spanish identity numbers, by the number's remainder modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _is_card(text: str) -> bool:
    return 13 <= len(number := _digits(text)) <= 19 and passes_luhn(number)


def _is_ipv4(text: str) -> bool:
    parts = (part.lstrip("0") or "0" for part in text.split("."))
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    number = "".join(str(int(sign, 36)) for sign in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_nir(text: str) -> bool:
    number = _digits(text)
    return 97 - int(number[:-2]) % 97 == int(number[-2:])


def _is_dni(text: str) -> bool:
    return _DNI_LETTERS[int(text[:8]) % 23] == text[-1]


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    ``pattern`` proposes spans, which grow leftwards over the characters of ``lead``, and ``confirm``
    accepts them. They start at ``score``, which rises near a word of ``context``. ``hint`` is a cheap
    pattern that any text with a match has. Spans of a ``base`` kind are kept whatever their score.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    base: bool = False
    lead: str = ""

    def proposals(self, text: str) -> Iterator[tuple[int, int]]:
        """Leftmost matches that do not overlap. Growing leftwards keeps the search linear in the text.

        A lookahead with a group named ``span`` proposes overlapping ones, so that a false start hides none.
        """
        floor = 0
        for match in re.finditer(self.pattern, text):
            start, end = match.span(match.re.groupindex.get("span", 0))
            if self.lead:
                start = floor + len(text[floor:start].rstrip(self.lead))
                if start == match.start():
                    floor = start
                    continue
            floor = end
            yield start, end

    def score_at(self, text: str, start: int, end: int) -> float:
        around = f"{text[max(0, start - _CHARS_BEFORE) : start]} {text[end : end + _CHARS_AFTER]}"
        words = set(_LETTERS.findall(around.lower()))
        leaning = bool(words.intersection(self.context.split())) - bool(
            words & _DOUBTING
        )
        return round(min(1.0, max(0.0, self.score + _CONTEXT_WEIGHT * leaning)), 6)


_CARD_WORDS = (
    "card credit debit visa mastercard amex cvv carte karte kreditkarte tarjeta"
)
_PHONE_WORDS = "phone tel telephone mobile cell call fax téléphone portable telefon handy teléfono móvil"
_HOST_WORDS = "ip address host client server login adresse dirección"

RECOGNIZERS = (
    Recognizer(
        "email",
        hint="@",
        pattern=r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        lead=ascii_letters + digits + "._%+-",
        confirm=bool,
        score=0.8,
        context="email mail contact write courriel kontakt correo",
        base=True,
    ),
    Recognizer(
        "ip",
        hint=r"[0-9]\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=_is_ipv4,
        score=0.6,
        context=_HOST_WORDS,
        base=True,
    ),
    Recognizer(
        "card",
        hint="[0-9]([ -]?[0-9]){12}",
        pattern="[0-9](?:[ -]?[0-9])++",
        confirm=_is_card,
        score=0.7,
        context=_CARD_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=_is_phone,
        score=0.6,
        context=_PHONE_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        hint="[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b(?<! [A-Z]{3})(?<! [A-Z]{4})",
        confirm=_is_iban,
        score=0.8,
        context="iban account bank transfer compte virement konto überweisung cuenta",
    ),
    Recognizer(
        "ssn",
        hint="[0-9]-[0-9]{2}-[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=_is_ssn,
        score=0.4,
        context="ssn social security taxpayer",
    ),
    Recognizer(
        "nir",
        hint="[12]( ?[0-9]){14}",
        pattern=r"\b[12](?: ?[0-9]){14}\b",
        confirm=_is_nir,
        score=0.5,
        context="nir insee sécurité sociale",
    ),
    Recognizer(
        "dni",
        hint="[0-9]{8}-?[A-Z]",
        pattern=r"\b[0-9]{8}-?[A-Z]\b",
        confirm=_is_dni,
        score=0.5,
        context="dni nif documento identidad",
    ),
    Recognizer(
        "ipv6",
        hint=":[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        confirm=_is_ipv6,
        score=0.6,
        context=_HOST_WORDS,
    ),
    Recognizer(
        "card_among_digits",
        hint="[0-9]([ -]?[0-9]){15}",
        pattern=r"\b(?=(?P<span>[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3})\b)",
        confirm=_is_card,
        score=0.5,
        context=_CARD_WORDS,
    ),
    Recognizer(
        "local_phone",
        hint="[0-9][ .-][0-9]{4}|0[1-9]([ .-]?[0-9]){7}",
        pattern=r"(?<![\w+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b|\b0[1-9](?:[ .-]?[0-9]){7,10}\b",
        confirm=_is_phone,
        score=0.3,
        context=_PHONE_WORDS,
    ),
)

BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def spans_in(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> Iterator[tuple[str, int, int, float]]:
    """Kind, start, end and score of each span. One of an added kind must cover something new."""
    taken = np.zeros(len(text), dtype=bool)
    for recognizer in recognizers:
        for start, end in recognizer.proposals(text):
            if recognizer.confirm(text[start:end]):
                score = recognizer.score_at(text, start, end)
                if recognizer.base or (
                    score >= min_score and not taken[start:end].all()
                ):
                    taken[start:end] = True
                    yield recognizer.kind, start, end, score


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``spans`` to every row: ``kind, start, end, score``, in the order of the kinds and then by start.

    Positions count code points from 0, and ``end`` is exclusive. Null and empty texts have no spans.
    Rows are handled one by one without a shuffle, in time proportional to their length.
    """

    def find(texts: pa.Array) -> pa.Array:
        any_hint = "|".join(recognizer.hint for recognizer in recognizers)
        rows = np.flatnonzero(
            pc.match_substring_regex(texts, any_hint).to_numpy(zero_copy_only=False)
        )
        suspects = texts.take(rows)
        hinted = [
            pc.match_substring_regex(suspects, recognizer.hint).to_pylist()
            for recognizer in recognizers
        ]
        spans = [[]] * len(texts)
        for row, text, *hints in zip(rows, suspects, *hinted):
            worth_trying = [
                recognizer for recognizer, hint in zip(recognizers, hints) if hint
            ]
            spans[row] = list(spans_in(text.as_py(), worth_trying, min_score))
        return pa.array(spans, pa.list_(_SPAN))

    send_code_with_tasks()
    return docs.withColumn("spans", F.arrow_udf(find, _SPANS)(whole_text()))


def redact(found: DataFrame) -> DataFrame:
    """In the rows of ``find_personal_data``, replace each span of ``text`` by its kind, as in ``[EMAIL]``.

    A span that begins inside an earlier one is merged into it. ``spans`` is dropped, as it no longer fits.
    """

    def cover(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        covered = []
        for text, spans in zip(texts.to_pylist(), all_spans.to_pylist()):
            parts, done = [], 0
            for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
                if span["start"] >= done:
                    parts += [text[done : span["start"]], f"[{span['kind'].upper()}]"]
                done = max(done, span["end"])
            covered.append("".join(parts) + text[done:] if spans else text)
        return pa.array(covered, pa.string())

    send_code_with_tasks()
    return found.withColumn("text", F.arrow_udf(cover, "string")("text", "spans")).drop(
        "spans"
    )
