"""Detection of candidate secrets, and feature extraction for classifying them."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick

# Each rule has one capture group, the candidate. The first six are published credential formats; the rest are generic.
RULES = {
    "private_key": r"(-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\s\w+/=:,\\]|-\w)*-----END [A-Z ]*PRIVATE KEY-----"
    r"|-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{20,})+)",
    "access_key_id": r"\b((?:AKIA|ASIA)[A-Z0-9]{16})\b",
    "prefixed_token": r"\b((?:gh[opsur]_|github_pat_|glpat-|xox[abpr]-|[sr]k_(?:live|test)_|sk-|AIza)[\w-]{16,})",
    # Limit the hyphens in the header: each could start another match, so an unbounded number would take quadratic time.
    "web_token": r"\b(eyJ\w{8,}(?:-\w*){0,8}\.[\w-]{8,}\.[\w-]{8,})",
    "url_password": r"://[^\s:/@]+:([^\s/@]{4,})@",
    "authorization": r"\b(?:Bearer|Basic) ([\w+/=.-]{12,})",
    "assignment": r"(?i:secret|token|passw(?:or)?d|pwd|key|credentials?)"
    r"""["']? ?(?::=|=>|[:=]) ?["']?([^\s"',;]{6,})""",
    "long_string": r"([\w+/-]{24,}={0,2})",
}

# Keywords that help classify a candidate, matched against its context, its file path or its value.
NEIGHBOUR_WORDS = {
    "credential": "access api auth authorization bearer credential key passwd password private pwd secret token",
    "digest": "build checksum commit digest etag hash id integrity md request revision sha uuid",
    "sample": "dummy example fake placeholder public replace sample your",
}
PATH_WORDS = {
    "settings": "cfg conf config credentials deploy env ini pem prod properties secrets settings yaml yml",
    "sample": "doc docs example examples fixtures md mock readme sample spec test tests",
    "generated": "dist lock min sum svg vendor",
}
PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|change|replace|redacted|your|xxxx|\*\*\*|\.\.\.|^(?:\$?\{|<|%\()",
    re.I,
)

_ANY_RULE_PATTERN = re.compile("|".join(RULES.values()), re.ASCII)
_SPECIFIC_RULE_PATTERN = re.compile("|".join(list(RULES.values())[:-1]), re.ASCII)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Hostnames in email addresses and URLs are stripped from the context, as they carry no signal about a nearby candidate.
_HOST_PATTERN = re.compile(r"(?:@|://)[\w.-]+")
_CONTEXT_CHARS = 80


@dataclass(frozen=True)
class Candidate:
    rule: str
    start: int
    end: int


def find_candidates(text: str) -> list[Candidate]:
    """Return non-overlapping candidates in text order. ``long_string`` applies only where no more specific rule matches."""
    rule_names = list(RULES)
    candidates = []
    last_end = 0
    for specific_match in [*_SPECIFIC_RULE_PATTERN.finditer(text), None]:
        gap_matches = _ANY_RULE_PATTERN.finditer(
            text, last_end, specific_match.start() if specific_match else len(text)
        )
        for match in [*gap_matches, specific_match] if specific_match else gap_matches:
            candidates.append(
                Candidate(rule_names[match.lastindex - 1], *match.span(match.lastindex))
            )
            last_end = match.end()
    return candidates


class CandidateFeatureExtractor:
    """Extracts features from a candidate's length, character transitions, dictionary coverage, path and context."""

    def __init__(self, dictionary: tuple[str, ...]):
        self._dictionary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            self._dictionary.add_word(word)
        self._dictionary.make_automaton()
        self._neighbour_words = [
            set(words.split()) for words in NEIGHBOUR_WORDS.values()
        ]
        self._path_words = [set(words.split()) for words in PATH_WORDS.values()]

    def features(self, text: str, path: str, candidate: Candidate) -> list[float]:
        value = text[candidate.start : candidate.end]
        words_before = _words(
            _HOST_PATTERN.sub(
                " ", text[max(candidate.start - _CONTEXT_CHARS, 0) : candidate.start]
            )
        )
        words_after = _words(
            _HOST_PATTERN.sub(" ", text[candidate.end : candidate.end + _CONTEXT_CHARS])
        )
        context_windows = (
            words_before[-1:],
            words_before[-2:-1],
            words_before[-4:-2],
            words_after[:2],
        )
        features = [
            len(value),
            *_transition_features(value),
            self._coverage(value.lower()),
            PLACEHOLDER_PATTERN.search(value) is not None,
            *(not keywords.isdisjoint(_words(path)) for keywords in self._path_words),
            *(
                not keywords.isdisjoint(window)
                for keywords in self._neighbour_words
                for window in context_windows
            ),
            *(candidate.rule == name for name in RULES),
        ]
        return list(map(float, features))

    def _coverage(self, value: str) -> float:
        matches = self._dictionary.iter(value) if len(self._dictionary) else ()
        return len(
            {
                pos
                for last_pos, length in matches
                for pos in range(last_pos - length + 1, last_pos + 1)
            }
        ) / len(value)


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _transition_features(value: str) -> list[float]:
    """Compute character-level features that measure how random a string looks.

    Random strings switch character class often, rarely have repeated or sequential characters, and have high entropy.
    """
    char_classes = [
        "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-"
        for c in value
    ]
    length = len(value)
    num_transitions = max(len(value) - 1, 1)
    entropy = (
        sum(count * math.log2(length / count) for count in Counter(value).values())
        / length
    )
    return [
        sum(a != b for a, b in pairwise(char_classes)) / num_transitions,
        sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value)) / num_transitions,
        len(set(pairwise(value))) / num_transitions,
        entropy,
        *(char_classes.count(char_class) / length for char_class in "aA0-"),
    ]
