"""Synthetic labelled findings to train on until a team has triaged its own. All values are derived from the row ID."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractweave.llm.credentials.features import DICTIONARY

_SECRET_NAMES = "password DB_PASSWORD pwd secret client_secret token TOKEN authToken access_token api_key apiKey"
_PUBLIC_NAMES = "sha256 sha1 md5 checksum commit revision etag uuid request_id traceId integrity public_key digest"
_OTHER_WORDS = "harbour velvet migrate quorum lantern orchard gradient thimble Verwaltung Schrank château cuaderno"
_PLAIN_PATHS = [
    "",
    "web",
    "forum/thread",
    "src/app.py",
    "lib/client.js",
    "deploy.sh",
    "docs/setup.md",
]
_SETTINGS_PATHS = [
    ".env",
    "config/prod.yml",
    "settings.py",
    "credentials",
    "app.properties",
]
_EXAMPLE_PATHS = [
    "tests/test_auth.py",
    "fixtures/user.json",
    "README.md",
    "examples/demo.js",
]
_GENERATED_PATHS = ["package-lock.json", "go.sum", "dist/app.min.js", "vendor/list.txt"]


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate secrets in typical contexts, plus common false positives: digests, IDs, names and placeholders."""

    def rand_int(salt: str, low: int, high: int) -> Column:
        return (
            F.pmod(F.xxhash64("id", F.lit(f"{salt} {seed}")), F.lit(high - low + 1))
            + low
        ).cast("int")

    def one_of(salt: str, *options: str | Column) -> Column:
        return F.elt(rand_int(salt, 1, len(options)), *map(F.lit, options))

    def rand_word(
        salt: str, words: str = " ".join(DICTIONARY) + 8 * f" {_OTHER_WORDS}"
    ) -> Column:
        return F.split_part(
            F.lit(words), F.lit(" "), rand_int(salt, 1, len(words.split()))
        )

    def fmt(template: str, *args: Column) -> Column:
        return F.format_string(template, *args)

    def rand_prefix(column: str, min_length: int, max_length: int) -> Column:
        return F.left(F.col(column), rand_int("length", min_length, max_length))

    def rand_assignment(names: str) -> Column:
        return F.concat(
            rand_word("name", names),
            one_of("operator", "=", ' = "', ": ", '": "', "='", " is ", " "),
        )

    hexadecimal = F.sha2(fmt(f"%d {seed}", F.col("id")), 512)
    base64 = F.regexp_replace(F.base64(F.unhex(hexadecimal)), r"[\s=]", "")
    phrase = F.array_join(
        F.slice(
            F.array(*(rand_word(f"word {n}") for n in range(6))),
            1,
            rand_int("words", 3, 6),
        ),
        " ",
    )
    base_columns = {
        "hex": hexadecimal,
        "base64": base64,
        "mixed": F.translate(base64, "+/", "xQ"),
        "phrase": phrase,
    }
    derived_columns = {
        "random": one_of(
            "shape",
            rand_prefix("hex", 20, 64),
            rand_prefix("mixed", 16, 48),
            rand_prefix("base64", 24, 64),
        ),
        "issued": one_of(
            "shape",
            fmt("AKIA%s", F.upper(rand_prefix("mixed", 16, 16))),
            F.concat(
                rand_word("prefix", "ghp_ glpat- AIza xoxb- npm_ sk_live_ sk-"),
                rand_prefix("mixed", 32, 48),
            ),
            fmt(
                "eyJ%s.eyJ%s.%s",
                rand_prefix("mixed", 17, 33),
                F.reverse("mixed"),
                rand_prefix("base64", 43, 43),
            ),
            fmt(
                "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----",
                F.repeat("base64", rand_int("n", 1, 20)),
            ),
        ),
        "password": one_of(
            "shape",
            rand_prefix("mixed", 8, 16),
            fmt(
                "%s%d%s",
                F.initcap(rand_word("stem", _OTHER_WORDS)),
                rand_int("n", 1, 9999),
                one_of("mark", "", "!", "#"),
            ),
        ),
        "identifier": one_of(
            "shape",
            F.regexp_replace(
                rand_prefix("hex", 32, 32), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
            ),
            F.translate(rand_prefix("hex", 20, 30), "abcdef", "012345"),
            rand_prefix("hex", 32, 64),
        ),
        "name": F.concat(
            one_of(
                "shape",
                F.replace(F.initcap("phrase"), F.lit(" ")),
                F.replace(
                    F.col("phrase"),
                    F.lit(" "),
                    one_of("separator", "-", "_", "/", ".", ""),
                ),
                F.upper(F.translate("phrase", " ", "_")),
            ),
            one_of("suffix", "", "", "2", "-2024", "_v3"),
        ),
        "placeholder": one_of(
            "shape",
            F.repeat(one_of("filler", "x", "X", "*", "0"), rand_int("n", 6, 40)),
            F.concat(rand_word("prefix", "ghp_ sk- AKIA"), F.repeat(F.lit("X"), 36)),
            fmt("${%s}", F.upper(rand_word("name", _SECRET_NAMES))),
            fmt("<your-%s-here>", rand_word("name", _SECRET_NAMES)),
            fmt("%s.get_%s()", rand_word("object"), rand_word("member")),
            rand_word("stock", "changeme password required undefined [REDACTED]"),
            rand_word("stem", _OTHER_WORDS),
        ),
        "as_secret": one_of(
            "lead", *3 * [rand_assignment(_SECRET_NAMES)], "Authorization: Bearer "
        ),
        "as_public": rand_assignment(_PUBLIC_NAMES),
        "in_url": fmt(
            "%s://%s:",
            rand_word("scheme", "postgres https redis amqp"),
            rand_word("user"),
        ),
        "in_prose": one_of("lead", "", "see ", "(", '"', "name = ", "https://example."),
        "tail": F.concat(one_of("tail", "", '" ', "\n", ", ", ". "), F.col("phrase")),
        "any_path": one_of(
            "path",
            *2 * _PLAIN_PATHS,
            *_SETTINGS_PATHS,
            *_EXAMPLE_PATHS,
            *_GENERATED_PATHS,
        ),
    }

    def make_case(
        is_secret: bool,
        value_column: str,
        before_column: str,
        after: Column = F.col("tail"),
        paths: Sequence = (),
    ) -> Column:
        return F.struct(
            F.col(value_column).alias("value"),
            fmt(
                "%s %s", rand_word("opening", _OTHER_WORDS), F.col(before_column)
            ).alias("before"),
            after.alias("after"),
            (one_of("path", *paths) if paths else F.col("any_path")).alias("path"),
            F.lit(is_secret).alias("is_secret"),
        )

    host, disclaimer = F.lit("@db.example.com/main"), one_of(
        "remark", '" # dummy', " (example only)", " // fake value"
    )
    cases = [
        *3 * [make_case(True, "random", "as_secret")],
        make_case(True, "password", "as_secret"),
        make_case(True, "password", "in_url", host),
        make_case(True, "issued", "as_secret"),
        make_case(True, "issued", "as_public"),
        make_case(True, "issued", "in_prose"),
        make_case(True, "random", "in_prose", paths=_SETTINGS_PATHS),
        make_case(False, "random", "in_prose", paths=_PLAIN_PATHS + _GENERATED_PATHS),
        make_case(False, "random", "as_secret", disclaimer, _EXAMPLE_PATHS),
        make_case(False, "random", "as_public"),
        make_case(False, "identifier", "as_public"),
        make_case(False, "identifier", "in_prose", paths=_PLAIN_PATHS + _EXAMPLE_PATHS),
        make_case(False, "name", "in_prose"),
        make_case(False, "name", "as_secret"),
        make_case(False, "placeholder", "as_secret"),
        make_case(False, "placeholder", "in_url", host),
    ]
    components_df = (
        spark.range(n_findings).withColumns(base_columns).withColumns(derived_columns)
    )
    return components_df.select(
        F.inline(F.slice(F.array(*cases), rand_int("case", 1, len(cases)), 1))
    )
