"""Secret detection rules."""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must never match the empty string. A match is dropped if its capture ``group`` has
    fewer than ``min_length`` characters. ``marker`` is a literal substring required by every match,
    used as a cheap prefilter to skip most texts.
    """

    kind: str
    pattern: str
    marker: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash that changes whenever the rule definition changes."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# A complete key block matches through its END line, including any headers, quotes or escaped line
# breaks. A truncated block matches its headers and all following base64 lines.
_KEY_LABEL = "[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY = f"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_KEY_LINE = r"(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+|[A-Za-z0-9+/=]{16,}+"
_TRUNCATED_KEY = rf"(?:(?:\s|\\++[nr])*+(?:{_KEY_LINE}))*+"

# Published key and token formats, and credentials in URLs and HTTP headers.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})",
        "PRIVATE KEY",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", ".eyJ"
    ),
    SecretRule(
        "github_token", r"(?<!\w)(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{60,})", "_"
    ),
    SecretRule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", "://"),
    SecretRule("bearer", r"(?<=Bearer )[A-Za-z0-9._~+/-]{20,}=*", "Bearer "),
)

RULES = (*BASE_RULES, *FORMAT_RULES)
