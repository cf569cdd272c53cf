"""Detect credentials, and distinguish copied examples from live secrets by their owner counts.

Regex rules find candidates. Distinct repositories and owners are then counted for each candidate's
SHA-256 across the corpus: a value shared by many owners comes from documentation or a template,
while a random-looking value with only one or two owners is probably in use. Only hashes of the
values are shuffled or stored. The module uses only built-in SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import DOC_KEY, select_with_key, materialize, sanitized_text
from skyledger.operators.joins import lookup_join
from skyledger.operators.ordered import over_clause


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of credential.

    The secret value is capture ``group`` of ``pattern``, which must end where the match ends.
    A ``base`` rule's values are always reported. Other rules report only live values.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    base: bool = False


# Generic credential patterns, followed by publicly documented token formats.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", base=True),
    SecretRule("hex", r"[0-9a-f]{32,}", base=True),
    SecretRule(
        "vendor", r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}"
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url", r"://[^\s:/@]++:([^\s/@]{8,}+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{63,}[A-Za-z0-9+/=])",
        group=1,
    ),
    SecretRule("random", r"[A-Za-z0-9+]{32,}"),
)

# Substrings that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your|xxxx|12345678"
)
_MIN_BITS_PER_CHARACTER = 3.0


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    max_owners: int = 2,
) -> DataFrame:
    """Return one row per secret found in each document.

    Columns: the document key, ``doc_id``, ``rule`` (index into ``RULES``), ``kind``, ``start`` and
    ``end`` (the value's zero-based code point offsets, end exclusive), ``match_start`` (start of the
    whole match, such as an assignment's name), ``secret_sha256``, ``n_repositories``, ``n_owners``
    and ``verdict``. The verdict is ``example`` for a value with more than ``max_owners`` owners,
    otherwise ``live`` if it looks random, otherwise ``placeholder``.

    ``owner`` and ``repository`` are column names; null counts as a distinct value in each. Null and
    empty texts have no secrets, and duplicate rows count once.
    Long texts are not truncated. Other columns are ignored regardless of name, and empty input
    gives empty output.
    """
    texts = select_with_key(
        docs,
        "doc_id",
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(repository).alias("repository"),
        sanitized_text().alias("text"),
    )
    candidates = materialize(_candidates(texts))
    verdict = (
        F.when(F.col("n_owners") > max_owners, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("placeholder")
    )
    occurrences = candidates.drop("owner", "repository").distinct()
    classified = lookup_join(
        occurrences, _count_owners(candidates), ["secret_sha256"]
    ).withColumns(
        {
            "verdict": verdict,
            "first_rule": F.expr(f"min(rule) {over_clause([*DOC_KEY, 'end'])}"),
        }
    )
    reported = classified.filter(
        _is_base_rule() | F.expr("verdict = 'live' AND rule = first_rule")
    )
    kind = F.lit([rule.kind for rule in RULES])[F.col("rule")].alias("kind")
    secret_cols = ["secret_sha256", "n_repositories", "n_owners", "verdict"]
    return reported.select(
        *DOC_KEY, "doc_id", "rule", kind, "start", "end", "match_start", *secret_cols
    )


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    max_owners: int = 2,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets`` from ``find_secrets``, sorted by start and rule."""
    findings = find_secrets(docs, owner, repository, max_owners)
    is_base = _is_base_rule().alias("base")
    secret = F.struct("start", "rule", "end", "kind", is_base, "verdict", "match_start")
    secrets_by_doc = findings.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(secret)).alias("secrets")
    )
    joined = select_with_key(docs, "doc_id").join(secrets_by_doc, DOC_KEY, "left")
    return joined.selectExpr("doc_id", "coalesce(secrets, array()) AS secrets")


def _is_base_rule() -> Column:
    return F.col("rule").isin([i for i, rule in enumerate(RULES) if rule.base])


def _count_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per secret.

    Spark partitions a distinct count by value, so a widely shared secret does not cause skew.
    """
    return candidates.groupBy("secret_sha256").agg(
        F.count_distinct("repository").alias("n_repositories"),
        F.count_distinct("owner").alias("n_owners"),
    )


def _candidates(texts: DataFrame) -> DataFrame:
    """Extract every rule's matches. End offsets are a running sum of gap and match lengths."""
    doc_cols = [*DOC_KEY, "doc_id", "owner", "repository"]
    extract_exprs = [
        F.regexp_extract_all("text", F.lit(rule.pattern), rule.group) for rule in RULES
    ]
    extracted = texts.select(
        "*", F.posexplode(F.array(*extract_exprs)).alias("rule", "values")
    )
    steps = F.coalesce(
        *(
            F.when(F.col("rule") == i, _match_offsets(rule))
            for i, rule in enumerate(RULES)
        )
    )
    matches = extracted.filter("size(values) > 0").select(
        *doc_cols,
        "rule",
        F.posexplode(F.arrays_zip("values", steps.alias("steps"))).alias("n", "m"),
    )
    value = F.col("m.values")
    hashed = matches.select(
        *doc_cols,
        "rule",
        "n",
        "m.steps.*",
        F.length(value).alias("length"),
        F.sha2(value, 256).alias("secret_sha256"),
        _looks_random(value).alias("looks_random"),
    ).distinct()
    with_offsets = hashed.selectExpr(
        "*", f"sum(step) {over_clause([*doc_cols, 'rule'], ['n'])} AS end"
    )
    meets_min_length = (
        F.col("length") >= F.lit([rule.min_length for rule in RULES])[F.col("rule")]
    )
    start_exprs = ("end - length AS start", "end - matched AS match_start")
    return with_offsets.filter(meets_min_length).selectExpr(
        *doc_cols, "rule", *start_exprs, "end", "secret_sha256", "looks_random"
    )


def _match_offsets(rule: SecretRule) -> Column:
    """Return each match's length (``matched``) and end offset delta (``step``), in code points."""

    def measure_match(gap: Column, match: Column) -> Column:
        step = (F.length(gap) + F.length(match)).alias("step")
        return F.when(
            match.isNotNull(), F.struct(F.length(match).alias("matched"), step)
        )

    matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
    return F.array_compact(
        F.zip_with(F.split("text", rule.pattern), matches, measure_match)
    )


def _looks_random(value: Column) -> Column:
    """Check that a value mixes letters and digits, has high entropy and is not a placeholder."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(value, char)) / F.length(value)
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
    has_digit_and_letter = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return (
        has_digit_and_letter
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & (entropy >= _MIN_BITS_PER_CHARACTER)
    )
