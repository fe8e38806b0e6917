"""Allow or block pages by URL using explicit rules, with a naive Bayes classifier as the fallback.

The classifier uses tokens from the host and path. Concatenated names such as `freebetsonline` are
segmented into words first, so the model generalizes to unseen hosts.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from math import log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import settle, settled, get_unused_column_name
from tallystar.llm.segmentation import Lexicon, extract_letter_runs, segment
from tallystar.operators.frames import collect_aggregates
from tallystar.operators.joins import attach
from tallystar.session import enable_skew_join_optimization

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a host as adult, gambling, pharmaceutical, spam, ad or malicious content.
UNWANTED_WORDS = frozenset("""
    adult porn xxx escort
    casino poker bets betting gambling jackpot
    pills viagra
    spam scam clickbait
    ads adserver popunder
    malware phishing warez keygen
    """.split())

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return in_domain & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlClassifier:
    """A multinomial naive Bayes model: `prior` is the prior log-odds of blocking, and `evidence`
    holds the log-likelihood ratio of each `token`."""

    prior: float
    evidence: DataFrame


def strip_html_tags(html: Column | str) -> Column:
    """Replace HTML tags with spaces. This is approximate, but sufficient for word counts."""
    return F.regexp_replace(html, "<[^<>]*+>", " ")


@settled
def tokenize_urls(pages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Parse each `url` into `host`, `path` and a sorted `tokens` array of their words.

    The host follows the first `://` and is ASCII-lowercased. A null `url` or one without `://`
    yields an empty host and path, and no tokens. Path tokens are prefixed with `/` to distinguish
    them from host tokens. Existing columns with these three names are overwritten.
    """
    enable_skew_join_optimization(pages.sparkSession)
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    decoded_path = F.coalesce(F.try_url_decode("path"), "path")
    letter_runs = F.array(
        extract_letter_runs("host"), extract_letter_runs(decoded_path)
    )
    join_key = get_unused_column_name(pages)
    keyed_df = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    ).withColumn(join_key, _hash_words(letter_runs))
    names_df = settle(
        keyed_df.select(join_key, letter_runs.alias("spelling"))
        .distinct()
        .select(join_key, F.posexplode("spelling").alias("in_path", "names"))
        .withColumn("mark", F.repeat(F.lit("/"), "in_path"))
        .select(join_key, "mark", F.explode("names").alias("name"))
    )
    tokens_df = (
        attach(names_df, segment(names_df.select("name").distinct(), lexicon), ["name"])
        .select(join_key, "mark", F.explode("words").alias("word"))
        .groupBy(join_key)
        .agg(F.sort_array(F.collect_list(F.concat("mark", "word"))).alias("tokens"))
    )
    tokenized_df = attach(keyed_df.drop("tokens"), tokens_df, [join_key], "left").drop(
        join_key
    )
    return tokenized_df.withColumn("tokens", F.coalesce("tokens", F.array()))


def label_by_host_words(
    pages: DataFrame, blocklist: Collection[str] = UNWANTED_WORDS
) -> DataFrame:
    """Add a weak `blocked` label that is true when any host token is in `blocklist`.

    Use this when no labeled URLs are available. A classifier trained on these labels also learns
    the words that co-occur with the blocklisted ones.
    """
    return pages.withColumn(
        "blocked", F.arrays_overlap("tokens", F.lit(sorted(blocklist)))
    )


def train_url_classifier(
    training_df: DataFrame, smoothing: float = 1.0
) -> UrlClassifier:
    """Train a naive Bayes classifier on the `tokens` and `blocked` columns of `training_df`.

    Smoothing is split between the classes in proportion to their size, so unseen tokens favor
    neither class. Null labels are ignored. With no training data, every URL is allowed.
    """
    class_filters = {"blocked": F.col("blocked"), "allowed": ~F.col("blocked")}

    def count_urls_and_tokens(condition: Column) -> Column:
        token_count = F.zeroifnull(F.sum(F.when(condition, F.size("tokens"))))
        return F.array(F.count_if(condition) + 1, token_count + 1)

    class_counts = collect_aggregates(
        training_df,
        **{
            name: count_urls_and_tokens(condition)
            for name, condition in class_filters.items()
        },
    )
    (blocked_urls, blocked_tokens), (allowed_urls, allowed_tokens) = class_counts
    smoothing_term = smoothing / (blocked_tokens + allowed_tokens)
    likelihood_ratio = (F.col("blocked") / blocked_tokens + smoothing_term) / (
        F.col("allowed") / allowed_tokens + smoothing_term
    )
    evidence_df = (
        training_df.select("blocked", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in class_filters.items()
            )
        )
        # Decimal sums do not depend on row order, which keeps verdicts deterministic.
        .select(
            "token", F.log(likelihood_ratio).cast("decimal(18,12)").alias("evidence")
        )
    )
    return UrlClassifier(log(blocked_urls / allowed_urls), settle(evidence_df))


def filter_urls(
    pages: DataFrame, classifier: UrlClassifier, rules: Iterable[UrlRule] = ()
) -> DataFrame:
    """Add the matched `rule` (or null), `verdict` and `score` to the output of `tokenize_urls`.

    Existing columns with these names are overwritten. The longest matching rule takes precedence;
    ties go to the longer host, then to the blocking rule. If no rule matches, a score above 0.5
    blocks the page, so a page without tokens gets the majority class. Duplicate rows are preserved.
    """
    join_key = get_unused_column_name(pages)
    keyed_df = pages.drop("score").withColumn(join_key, _hash_words(F.col("tokens")))
    log_odds = classifier.prior + F.zeroifnull(F.sum("evidence"))
    scores_df = (
        keyed_df.select(join_key, "tokens")
        .distinct()
        .select(join_key, F.explode_outer("tokens").alias("token"))
        .join(classifier.evidence, "token", "left")
        .groupBy(join_key)
        .agg((1 / (1 + F.exp(-log_odds))).alias("score"))
    )
    matched_rule = F.lit(None).cast("string")
    verdict = F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)
    for rule in sorted(
        rules, key=lambda rule: (len(str(rule)), len(rule.host), rule.verdict)
    ):
        matched_rule = F.when(rule.fits(), str(rule)).otherwise(matched_rule)
        verdict = F.when(rule.fits(), rule.verdict).otherwise(verdict)
    return (
        attach(keyed_df, scores_df, [join_key])
        .drop(join_key)
        .withColumns({"rule": matched_rule, "verdict": verdict})
    )


def _hash_words(words: Column) -> Column:
    """Hash an array of any length into a compact, fixed-size join key."""
    return F.unhex(F.md5(F.to_json(words)))
