"""Detect credentials in text using regex rules and sliding-window entropy.

Each text is scanned within its partition, so no shuffle is needed. Span offsets are in code
points, and end offsets are exclusive.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from nightrate.llm.batches import limit_arrow_batch_size, map_texts
from nightrate.llm.spans import replace_spans

SECRETS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule whose capture ``group`` is a secret of at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A character set and its threshold for entropy-based detection.

    A run of these ``characters`` is a secret if any substring of length ``window`` has at least
    ``min_bits`` of entropy per character. Thresholds differ because smaller character sets have a
    lower maximum entropy.
    """

    kind: str
    characters: str
    window: int
    min_bits: float


RULES = (
    SecretRule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", window=20, min_bits=3.0),
    CharacterClass("entropy_base32", "A-Z2-7", window=20, min_bits=3.5),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=20, min_bits=3.8),
    # Keep last so that the lowercase part of a longer key is not reported as a separate secret.
    CharacterClass("entropy_base36", "a-z0-9", window=20, min_bits=3.4),
)

# High-entropy false positives: words, identifiers and paths made of words and short numbers,
# uppercase constants, plain numbers, UUIDs, placeholders and sequential characters.
ALLOW_LIST = (
    r"(?:(?:[A-Z]?[a-z]{2,}(?![a-z]))+\d{0,4}(?:[+/_-]|$)|[A-Za-z]?\d{0,8}(?:[+/_-]|$))+",
    r"[A-Z_-]+",
    r"[\d/_+-]+",
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i).*(example|placeholder|changeme|abcdefgh|0123456789).*",
)


@dataclass(frozen=True)
class SecretScanner:
    """A secret detector configured with regex rules and entropy thresholds.

    Candidates that fully match an ``allow_list`` pattern skip the entropy check. The allow list
    never suppresses rule matches. A rule reports the span of its capture group (the credential
    only) or, with ``whole_matches``, the full match, including e.g. the name before a password.
    """

    rules: tuple[SecretRule, ...] = RULES
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST
    whole_matches: bool = False

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each secret, sorted by start, then declaration order.

        Rule matches may overlap. Entropy matches are added only if not already fully covered.
        """
        findings = [
            (rule.kind, *match.span(0 if self.whole_matches else rule.group))
            for rule in self.rules
            for match in re.finditer(rule.pattern, text)
            if len(match[rule.group]) >= rule.min_length
        ]
        covered = bytearray(len(text))
        for _, start, end in findings:
            covered[start:end] = b"\1" * (end - start)
        for kind, start, end in self._random_runs(text):
            if 0 in covered[start:end]:
                covered[start:end] = b"\1" * (end - start)
                findings.append((kind, start, end))
        return sorted(findings, key=lambda span: span[1])

    def _random_runs(self, text: str) -> Iterator[tuple[str, int, int]]:
        for charset in self.classes:
            for match in re.finditer(
                f"[{charset.characters}]{{{charset.window},}}", text
            ):
                if any(re.fullmatch(pattern, match[0]) for pattern in self.allow_list):
                    continue
                entropies = window_entropies(match[0], charset.window)
                if any(entropy >= charset.min_bits for entropy in entropies):
                    yield (charset.kind, *match.span())


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each substring of length ``window``.

    The entropy is ``log2(window) - sum(n * log2(n)) / window`` over the character counts, so
    sliding the window updates only two terms: those of the incoming and outgoing characters.
    """
    n_log_n = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    counts: Counter[str] = Counter()
    total = 0.0
    for position, incoming in enumerate(candidate):
        if position >= window:
            outgoing = candidate[position - window]
            counts[outgoing] -= 1
            total += n_log_n[counts[outgoing]] - n_log_n[counts[outgoing] + 1]
        counts[incoming] += 1
        total += n_log_n[counts[incoming]] - n_log_n[counts[incoming] - 1]
        if position >= window - 1:
            yield math.log2(window) - total / window


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return ``doc_id`` and the ``secrets`` spans for each row of ``docs``, including duplicates.

    Null or empty texts have no secrets. Null ids pass through, and other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """
    return map_texts(
        docs,
        lambda texts: [(scanner.scan(text),) for text in texts],
        SECRETS_SCHEMA,
        keep=["doc_id"],
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping secrets are merged into one placeholder, and null texts stay null.
    """

    def redact_text(text: str | None) -> str | None:
        return text and replace_spans(
            text, [span[1:] for span in scanner.scan(text)], placeholder
        )

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(redact_text, texts.to_pylist())), pa.string())

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("text", redact("text"))
