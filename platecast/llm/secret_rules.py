"""Regex rules for detecting and locating secrets in batches of text."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one ``kind`` of secret using the leftmost non-overlapping matches of ``pattern``.

    The secret value is capture group ``group`` and must be at least ``min_chars`` long. The pattern must use only syntax
    supported by both Python and RE2. Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        digest = hashlib.sha256(
            f"{self.min_chars} {self.group} {self.pattern}".encode()
        )
        return f"{self.kind}@{digest.hexdigest()[:12]}"

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(text_index, start, end, value_start, value_end)`` for each secret, with offsets in code points."""
        pattern = re.compile(self.pattern, re.ASCII)
        # Prefilter with RE2, which rejects most texts far more cheaply but cannot return all match positions.
        for text_index in np.flatnonzero(
            pc.match_substring_regex(texts, self.pattern)
        ).tolist():
            for match in pattern.finditer(texts[text_index].as_py()):
                value_start, value_end = match.span(self.group)
                if value_end - value_start >= self.min_chars:
                    yield text_index, *match.span(), value_start, value_end


# Assignments to names that suggest a secret, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Well-known formats: PEM private keys, JSON Web Tokens, and passwords embedded in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\r\n]*)",
        32,
        1,
    ),
    SecretRule(
        "web_token",
        r"\beyJ[A-Za-z0-9_-]{8,512}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}",
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 4, 1),
)

DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)
