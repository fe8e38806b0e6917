"""Default corpus configuration: URL allow/block rules and source mixture weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.mixing import MixtureLevel, mix_sources
from tallystar.llm.url_filter import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Fraction of documents to reject, starting from the lowest quality score.
QUALITY_QUANTILE = 0.1

# Sources for each curated domain. All other sources default to the "web" domain.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
MIXTURE = (
    MixtureLevel("domain", {"web": 0.5, "books": 0.25, "news": 0.25}),
    MixtureLevel("lang", {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}, default=0.05),
    MixtureLevel("source"),
)
MAX_EPOCHS = 2


def apply_standard_mixture(docs: DataFrame) -> DataFrame:
    """Add a `domain` column and apply `MIXTURE`, using the corpus size as the token budget."""
    domain = F.lit("web")
    for domain_name, sources in CURATED_SOURCES.items():
        domain = F.when(F.col("source").isin(*sources), domain_name).otherwise(domain)
    return mix_sources(
        docs.withColumn("domain", domain), MIXTURE, max_epochs=MAX_EPOCHS
    )
