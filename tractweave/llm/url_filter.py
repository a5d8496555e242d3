"""URL filtering with allow and block glob rules on the canonical host and path.

All rules are compiled into one bit-parallel automaton, which scans each URL once. There is no shuffle,
so a host that accounts for most of the pages does not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.llm.canonical_urls import canonicalize_host, canonicalize_path
from tractweave.llm.columns import nested_literal, lower_ascii, text_or_empty
from tractweave.llm.wildcards import FIELD_END, WildcardAutomaton, escape

# The automaton is serialized into the task closure and takes 64 bytes per byte of rule pattern.
MAX_RULE_BYTES = 1 << 18
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Globs that must match the full host and path. The host ``*.example.org`` also matches ``example.org``.

    Unless ``as_written`` is set, they match the canonical URL, so equivalent spellings cannot bypass the rule.
    """

    name: str
    verdict: str
    host: str = "*"
    path: str = "*"
    priority: int = 0
    as_written: bool = False

    @classmethod
    def site(
        cls,
        verdict: str,
        host: str,
        path: str = "/",
        priority: int = 1,
        as_written: bool = False,
    ) -> "UrlRule":
        """Create a rule that matches paths starting with ``path`` on a host and all its subdomains."""
        return cls(
            host + path,
            verdict,
            f"*.{escape(host)}",
            f"{escape(path)}*",
            priority,
            as_written,
        )


# Keywords that indicate a site category when delimited by dots or hyphens in a host name.
_HOST_WORDS = {
    "adult": "adult escort escorts nsfw porn porno xxx",
    "advertising": "ads adserver adservice clicktrack popunder tracker",
    "gambling": "bets betting casino casinos jackpot poker roulette slots",
    "pharmacy": "cialis pills viagra",
    "piracy": "cracks keygen torrents warez",
    "spam": "backlinks linkfarm spam",
}
# Path patterns for pages and files with no useful text content.
_PATHS = {
    "account": "*/login */login.php */logout */signin */signup /wp-admin/* /wp-login.php",
    "binary": "*.apk *.dmg *.exe *.iso *.msi *.rar *.tar.?z *.zip",
    "media": "*.avi *.gif *.jpeg *.jpg *.mp[34] *.png *.webp",
    "shop": "*/cart */cart/* */checkout */checkout/*",
}
UNWANTED_URLS = (
    *(
        UrlRule(f"{topic}:{word}", "block", host=f"*[.-]{word}[.-]*")
        for topic, words in _HOST_WORDS.items()
        for word in words.split()
    ),
    *(
        UrlRule(f"{topic}:{glob}", "block", path=glob)
        for topic, globs in _PATHS.items()
        for glob in globs.split()
    ),
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = UNWANTED_URLS,
    default: str = "allow",
    url_column: str = "url",
) -> DataFrame:
    """Add or replace ``host``, ``path``, the name of the matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z lowercased and
    any port retained. The path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is
    null or has no ``://``, and neither is truncated. Rules are matched against their canonical forms.

    If several rules match, precedence goes to the highest priority, then the longest pattern, then the first
    listed. If none match, ``rule`` is null and the verdict is ``default``. Rows are evaluated independently.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-rule.priority, -len(rule.host + rule.path))
    )
    if (
        sum(len((rule.host + rule.path).encode()) for rule in sorted_rules)
        > MAX_RULE_BYTES
    ):
        raise ValueError(
            f"The rules are longer than {MAX_RULE_BYTES} bytes; join long lists of plain hosts instead"
        )
    automaton = WildcardAutomaton(list(map(_rule_globs, sorted_rules)))

    @F.arrow_udf("int")
    def first_match(inputs: pa.Array) -> pa.Array:
        return pa.array(automaton.first_match(inputs))

    url = text_or_empty(url_column)
    host = lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    raw_fields = (
        (host, path)
        if any(rule.as_written for rule in sorted_rules)
        else (F.lit(""), F.lit(""))
    )
    match_input = F.concat(
        _fields(canonicalize_host(host), canonicalize_path(path)), _fields(*raw_fields)
    )
    rule_lookup = nested_literal(
        [[rule.name, rule.verdict] for rule in sorted_rules], "array<array<string>>"
    )
    matched_rule = F.get(rule_lookup, first_match(match_input))
    verdict = F.coalesce(matched_rule[1], F.lit(default))
    return pages.withColumns(
        {"host": host, "path": path, "rule": matched_rule[0], "verdict": verdict}
    )


def _fields(host: Column, path: Column) -> Column:
    """Encode host and path as automaton fields. A leading dot lets one glob match a domain and its subdomains."""
    terminator = F.lit(bytes([FIELD_END]))
    return F.concat(
        F.lit(b"."), host.cast("binary"), terminator, path.cast("binary"), terminator
    )


def _rule_globs(rule: UrlRule) -> list[str]:
    """Return the globs for the canonical host and path, followed by those for the raw host and path."""
    globs = [rule.host if rule.host.startswith("*") else f".{rule.host}", rule.path]
    return ["*", "*", *globs] if rule.as_written else [*globs, "*", "*"]
