"""Regex patterns for candidate secrets and feature extraction for the classifier."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 80

_KEY_NAME = (
    r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth|bearer)"
)
_PRIVATE_KEY_START = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY = (
    _PRIVATE_KEY_START
    + r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{1,40}-----|(?:\s*+[A-Za-z0-9+/=]{16,}+)*+)"
)
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{3,}+(?=@)"
_LONG_TOKEN = rf"(?=[\w+/-]*?(?:\d|[a-z][A-Z]))[\w+/-]{{20,}}+(?:\.[\w+/-]{{16,}}+)*+(?:(?<!{_KEY_NAME})==?)?"
_AFTER_KEY_NAME = rf"""(?=[\h"'=:])(?<={_KEY_NAME})["']?"""
_ASSIGNMENT_OPERATOR = r"(?:=>?|:=?)"
_BARE_VALUE = r"""[^\s"'`,;=>][^\s"'`,;]{5,}"""
_QUOTED_VALUE = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]|\\.){{6,}}+(?={quote})" for quote in "\"'`"
)

# Group 1 captures any operator and opening quote; the rest of the match is the candidate. The patterns run separately
# so that a harmless phrase matched by the second, in quotes or in prose, cannot hide a secret from the first.
CANDIDATE_PATTERNS = (
    rf"""{_PRIVATE_KEY}|({_AFTER_KEY_NAME}\h*+{_ASSIGNMENT_OPERATOR}\h*+["']?)(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|{_BARE_VALUE})"""
    rf"|(?<![\w+/-])(?:{_URL_PASSWORD}|{_LONG_TOKEN})",
    rf"""({_AFTER_KEY_NAME}(?>\h*+{_ASSIGNMENT_OPERATOR}|\h++is[\h:]|\h)\h*+["'`]?)(?!{_PRIVATE_KEY_START}|{_URL_PASSWORD})"""
    rf"(?:{_QUOTED_VALUE}|{_BARE_VALUE}(?<!{_KEY_NAME}{_ASSIGNMENT_OPERATOR}))",
)

# Publicly documented credential formats.
SECRET_FORMATS = {
    "private_key": _PRIVATE_KEY_START,
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}",
    "github_token": r"gh[opsur]_\w{30}|github_pat_\w{30}",
    "gitlab_token": r"glpat-[\w-]{20}",
    "google_api_key": r"AIza[\w-]{30}",
    "slack_token": r"xox[abprs]-[\w-]{15}",
    "package_token": r"(?:npm_|pypi-|hf_)[\w-]{30}",
    "secret_key": r"[sr]k[_-][\w-]{20}",
    "web_token": r"eyJ[\w-]+\.eyJ[\w-]+\.",
}

# Common words in identifiers, paths and placeholders.
DICTIONARY = """
    abstract access account action admin agent api application archive array article asset auth base blog body
    buffer build button cache call change check class client code com common component config connection content
    context control count create current custom data date default delete demo dev doc domain dummy edit element
    enter env error event example factory fake false field file filter form from function get group handle header
    here home host http image index info input insert instance item java key label lib link list load local log
    main manager map media message method model module name network new none not null number object option org
    output package page param pass password path placeholder port post private process product project property
    provider public put query read redacted release replace report request required resource response result
    sample search secret server service session set setting source src start state static status store string
    style system table test text the this time token true type update upload url user util value version view
    with word your
""".split()

_CONTEXT_KEYWORDS = {
    "secret_word": "password passwd passphrase pwd pass secret token key apikey credential credentials auth bearer",
    "public_word": "sha sha1 sha256 sha512 md5 hash checksum digest commit revision etag uuid id integrity public",
    "example_word": "example sample dummy fake placeholder mock replace",
}
_PATH_PATTERNS = {
    "example_path": r"(?<![a-z])(?:tests?|spec|fixtures?|examples?|samples?|docs?|readme)(?![a-z])",
    "settings_path": r"(?<![a-z])(?:env|config|settings|secrets?|credentials|properties|ini|npmrc|netrc)(?![a-z])",
    "generated_path": r"(?<![a-z])(?:lock|sum|min|map|svg|vendor|dist)(?![a-z])",
}
_TRANSITION_PATTERNS = {
    "letter_digit": r"[A-Za-z](?=\d)|\d(?=[A-Za-z])",
    "lower_upper": r"[a-z](?=[A-Z])",
    "to_separator": r"[A-Za-z\d](?=[_./-])",
    "to_symbol": r"[^\w./+=-]",
    "consonant_vowel": r"(?i)[b-df-hj-np-tv-z](?=[aeiou])",
    "same_character": r"(.)(?=\1)",
}


def detect_secret_format(value: Column) -> Column:
    """Return the name of the credential format that matches the start of the value, or null if none does."""
    return F.coalesce(
        *(
            F.when(value.rlike(f"^(?:{pattern})"), name)
            for name, pattern in SECRET_FORMATS.items()
        )
    )


def extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Build classifier features from a candidate, its surrounding text and its file path. Inputs must be non-null."""
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
    before = F.regexp_replace(
        F.right(before, F.lit(CONTEXT_CHARS)), "(?<=[a-z])(?=[A-Z])", " "
    )
    after = F.left(after, F.lit(CONTEXT_CHARS))

    features = {
        "length": length,
        "has_format": detect_secret_format(value).isNotNull(),
        "is_hexadecimal": value.rlike(r"^(?:[0-9a-f]++|[0-9A-F]++)$"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(value, dictionary_pattern, "")) / length,
        "is_assigned": before.rlike(r"""[=:>] ?["']?\z"""),
        "is_url_password": before.rlike(r"://[^\s:/@]+:\z") & after.startswith("@"),
    }
    features |= {
        name: F.regexp_count(value, F.lit(pattern)) / length
        for name, pattern in _TRANSITION_PATTERNS.items()
    }
    features |= {
        name: F.lower(path).rlike(pattern) for name, pattern in _PATH_PATTERNS.items()
    }
    for name, keywords in _CONTEXT_KEYWORDS.items():
        keyword = rf"(?i:{'|'.join(keywords.split())})"
        sep = r"[^\pL\d]"
        alnum = r"[\pL\d]"
        features[f"{name}_just_before"] = before.rlike(
            rf"(?<!{alnum}){keyword}{sep}*+\z"
        )
        features[f"{name}_before"] = before.rlike(
            rf"(?<!{alnum}){keyword}(?:{sep}++{alnum}++){{0,2}}{sep}*+\z"
        )
        features[f"{name}_after"] = after.rlike(
            rf"^{sep}*+(?:{alnum}++{sep}++){{0,2}}{keyword}(?!{alnum})"
        )
    return {name: feature.cast("double") for name, feature in features.items()}
