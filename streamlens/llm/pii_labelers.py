"""PII candidate span detection, with regex, gazetteer and context labelers that vote on each candidate."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LABELERS = ("shape", "checksum", "gazetteer", "cue", "syntax")
KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "secret",
    "name",
    "address",
)

# Gazetteers: common given names, titles, street suffixes, and words that indicate a location or organization.
_GIVEN_NAMES = (
    "Ahmed|Alejandro|Alice|Andrew|Anthony|Barbara|Carlos|Carmen|Catherine|Charles|Christopher|Claire|Daniel|David|"
    "Elizabeth|Emily|Emma|Fatima|Francisco|François|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|Jessica|John|José|"
    "Joseph|Juan|Julia|Jürgen|Karen|Klaus|Laura|Linda|Lucía|Margaret|Maria|Marie|Mary|Matthew|Michael|Mohammed|"
    "Monika|Nathalie|Olivia|Patricia|Paul|Peter|Philippe|Pierre|Priya|Richard|Robert|Sabine|Sarah|Sophie|Stefan|"
    "Susan|Thomas|William|Wolfgang"
)
_TITLES = (
    r"Dr\.?|Frau|Herr|Madame|Monsieur|Mr\.?|Mrs\.?|Ms\.?|Prof\.?|Señor|Señora|name is"
)
_STREET_SUFFIXES = "Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street|St"
_NON_PERSON_WORDS = "Airport|Avenue|Bank|Bridge|Center|College|Foundation|Hospital|Inc|Island|Museum|Park|Street|University"

# Preceding words that suggest a span is a non-personal identifier.
_NEGATIVE_CUES = frozenset(
    "build checksum commit digest doi hash invoice isbn md5 model order part release revision section serial sha sha1 "
    "sha256 sku timestamp tracking uuid version".split()
)
_EMAIL_CUES = "contact correo courriel email mail reach write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"
_SECRET_CUES = "apikey auth bearer credential key passwd password pwd secret token"
_CONTEXT_CHARACTERS = 48
_CUE_DISTANCE = 4


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_ipv4(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_valid_card_number(text: str) -> bool:
    weighted = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(_extract_digits(text)))
    )
    return (
        12 <= len(_extract_digits(text)) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def _is_valid_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


@dataclass(frozen=True)
class Detector:
    """Candidate patterns and labeler settings for one kind of PII.

    `trigger` is a cheap prefilter that must match every text containing a candidate. Each match of `pattern` is a
    candidate unless its `rest` group is unmatched, which lets a pattern skip long non-candidate runs in linear time.
    An optional `span` group narrows the reported span. If `certain` is set, a candidate that passes `checksum` (if
    any) is PII regardless of the other votes. `shape`, `listed` and `unlisted` are matched against the span, and
    `cues` lists context words that may precede it.
    """

    kind: str
    trigger: str
    pattern: str
    shape: str
    cues: str
    checksum: Callable[[str], bool] | None = None
    listed: str = "(?!)"
    unlisted: str = "(?!)"
    certain: bool = False


_CARD_LABELERS = {
    "shape": r"\d{4}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})",
    "cues": "amex card carte credit debit karte mastercard payment tarjeta visa",
    "checksum": _is_valid_card_number,
    "listed": "^(2[2-7]|3[457]|4|5[1-5]|6011|62|65)",
    "unlisted": "^[01789]",
}
_PHONE_LABELERS = {
    "shape": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d){6,10}",
    "cues": _PHONE_CUES,
    "checksum": lambda text: 9 <= len(_extract_digits(text)) <= 15,
    "listed": r"^\+(1|7|33|34|39|44|49|52|55|61|81|86|91)[ (-].{8}",
}

DETECTORS = (
    Detector(
        "email",
        trigger="@",
        pattern=r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        shape=r"[^@]{1,64}@.*\.[A-Za-z]{2,}",
        cues=_EMAIL_CUES,
        listed=r"(?i)@(gmail|gmx|hotmail|icloud|mail|outlook|proton|yahoo)",
        unlisted=r"(?i)^(admin|info|no-?reply|postmaster|sales|support)@",
        certain=True,
    ),
    Detector(
        "ip",
        trigger=r"[0-9]\.[0-9]+\.[0-9]",
        pattern=r"[0-9]+(?P<rest>(?:\.[0-9]+){3})?",
        shape=r"(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}",
        cues="address client from host ip login server",
        checksum=_is_valid_ipv4,
        unlisted=r"^(0|10|127|169\.254|192\.168|255)\.",
        certain=True,
    ),
    Detector(
        "card",
        trigger="(?:[0-9][ -]?){12}",
        pattern="[0-9](?:[ -]?[0-9]){11,}",
        certain=True,
        **_CARD_LABELERS,
    ),
    Detector(
        "phone",
        trigger=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        certain=True,
        **_PHONE_LABELERS,
    ),
    Detector(
        "email",
        trigger=r"[\[( ]dot[\]) ]",
        pattern=r"\b[\w.+-]{1,64}(?: ?[\[(]at[\])] ?| at )[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?| dot )[\w-]{1,63}){1,4}",
        shape=r".*[\[(]at[\])].*",
        cues=_EMAIL_CUES,
        listed=r"\b(com|de|edu|es|fr|gov|net|org|uk)$",
    ),
    # The next two detectors catch numbers adjacent to other digits, where the greedy patterns above overmatch.
    Detector(
        "card",
        trigger="(?:[0-9][ -]?){13}",
        pattern=r"\b(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        **_CARD_LABELERS,
    ),
    Detector(
        "phone",
        trigger=r"\+[0-9]",
        pattern=r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}\b",
        **_PHONE_LABELERS,
    ),
    Detector(
        "phone",
        trigger="[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+])(?<!\d[ .-])(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{4}(?![ .-]?\d)",
        shape=r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        cues=_PHONE_CUES,
        unlisted=r"^\(?8(00|33|44|55|66|77|88)\b",
    ),
    Detector(
        "national_id",
        trigger="[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        pattern=r"\b\d{3}([ -])\d{2}\1\d{4}\b",
        shape=r"\d{3}-\d{2}-\d{4}",
        cues="security social ssn taxpayer",
        unlisted=r"^(000|666|9)|\b00\b|0000$",
    ),
    Detector(
        "iban",
        trigger="[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        shape=r"[A-Z]{2}\d{2} .*",
        cues="account bank iban konto transfer",
        checksum=_is_valid_iban,
        listed="^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
    ),
    Detector(
        "secret",
        trigger="[0-9][A-Za-z0-9_-]{9}|[A-Za-z0-9_-]{9}[0-9]|A[KS]IA",
        pattern=r"(?<![\w-])(?=[\w-]{0,200}\d|A[KS]IA)(?=[\d_-]{0,200}[A-Za-z])[A-Za-z0-9_-]{20,200}(?![\w-])",
        shape=r"A[KS]IA[A-Z0-9]{16}|(?=(?:.*?[a-z][A-Z0-9]){4})(?=.*[A-Z]).*",
        cues=_SECRET_CUES,
        listed="^(A[KS]IA|AIza|gh[opsu]_|glpat-|[rs]k_live_|xox[abp]-)",
    ),
    Detector(
        "secret",
        trigger="(?i:key|pwd|passw(?:or)?d|secret|token)[\"']? ?[:=]",
        pattern=r"""(?i:key|pwd|passw(?:or)?d|secret|token)["']? ?[:=] ?["']?(?P<span>(?=\S{0,40}\d)[^\s"',;]{6,})""",
        shape=r"[\w!#$%&*+/=@^-]+",
        cues=_SECRET_CUES,
    ),
    Detector(
        "name",
        trigger=f"(?:{_GIVEN_NAMES}|{_TITLES}) ",
        pattern=(
            rf"\b(?:(?:{_TITLES}) |(?=(?:{_GIVEN_NAMES}) [A-ZÀ-Þ][a-zß-ÿ]))"
            r"(?P<span>[A-ZÀ-Þ][a-zß-ÿ]{1,30}(?:[ -][A-ZÀ-Þ][a-zß-ÿ]{1,30}){0,2})\b"
        ),
        shape=rf"\w+ (?!(?:{_NON_PERSON_WORDS})$)[\w-]+",
        cues="dr frau herr madame monsieur mr mrs ms name prof señor señora signed",
        listed=rf"^({_GIVEN_NAMES})\b",
        unlisted=rf"\b({_NON_PERSON_WORDS})\b",
    ),
    Detector(
        "address",
        trigger="[0-9] [A-Z][a-z]+ [A-Z]",
        pattern=rf"\b\d{{1,5}} (?:[A-Z][a-z]{{1,30}} ){{1,3}}(?:{_STREET_SUFFIXES}|Court|Drive|Place|Way)\b",
        shape=rf"\d+ \w+ (?:{_STREET_SUFFIXES})",
        cues="address deliver home live lives resides ship",
        listed=f" ({_STREET_SUFFIXES})$",
    ),
)


class Candidate(NamedTuple):
    """A candidate span with code point offsets. Each of `LABELERS` votes 1 (PII), -1 (not PII) or 0 (abstain)."""

    kind: str
    start: int
    end: int
    certain: bool
    votes: tuple[int, ...]
    features: tuple[str, ...]


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield the row index, text and candidates for each text that passes the vectorised trigger prefilter."""

    def match_mask(values: pa.Array, trigger: str) -> np.ndarray:
        return (
            pc.match_substring_regex(values, trigger)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )

    rows = np.flatnonzero(
        match_mask(texts, "|".join(detector.trigger for detector in DETECTORS))
    )
    matched_texts = texts.take(rows)
    trigger_masks = np.column_stack(
        [match_mask(matched_texts, detector.trigger) for detector in DETECTORS]
    )
    for row, text, mask in zip(rows.tolist(), matched_texts.to_pylist(), trigger_masks):
        yield row, text, [
            candidate
            for i in np.flatnonzero(mask)
            for candidate in _run_detector(DETECTORS[i], text)
        ]


def _run_detector(detector: Detector, text: str) -> Iterator[Candidate]:
    pattern = re.compile(detector.pattern)
    required_group, span_group = (
        name if name in pattern.groupindex else 0 for name in ("rest", "span")
    )
    return (
        _label_candidate(detector, text, *match.span(span_group))
        for match in pattern.finditer(text)
        if match[required_group]
    )


def _label_candidate(detector: Detector, text: str, start: int, end: int) -> Candidate:
    span = text[start:end]
    before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
    after = text[end : end + _CONTEXT_CHARACTERS]
    words_before, words_after = (
        re.findall(r"[^\W_]+", context.lower()) for context in (before, after)
    )
    cues = detector.cues.split()
    cue_votes = (
        (word in cues) - (word in _NEGATIVE_CUES)
        for word in reversed(words_before[-_CUE_DISTANCE:])
    )
    is_embedded = re.search(r"[\w/]\Z", before) or re.match(r"[\w/]", after)
    passes_checksum = detector.checksum(span) if detector.checksum else None
    votes = {
        "shape": int(bool(re.fullmatch(detector.shape, span))),
        "checksum": {True: 1, False: -1, None: 0}[passes_checksum],
        "gazetteer": (
            -1
            if re.search(detector.unlisted, span)
            else int(bool(re.search(detector.listed, span)))
        ),
        "cue": next((vote for vote in cue_votes if vote), 0),
        "syntax": (
            -1
            if is_embedded
            else int(bool(re.search(r"""(?:[:=] ?["']|=)\Z""", before)))
        ),
    }
    word_shape = re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "a", span))
    features = [f"outline {word_shape}", f"length {len(span)}"]
    # Exclude cue words from the features to avoid double-counting their votes.
    features += [
        f"before {word}"
        for word in words_before[-2:]
        if word not in cues and word not in _NEGATIVE_CUES
    ]
    features += [f"after {word}" for word in words_after[:1]]
    is_certain = detector.certain and passes_checksum is not False
    return Candidate(
        detector.kind,
        start,
        end,
        is_certain,
        tuple(votes[name] for name in LABELERS),
        tuple(features),
    )
