"""Production settings for corpus mixing, sharding and tokenization."""

from pyspark.sql.functions import coalesce, col, lit, when

from closebook.llm.mixing import MixtureLevel, MixtureRecipe

SHARD_COUNT = 40

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

# Sources for each curated domain. Unlisted sources default to web.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
    "forums": ("src10", "src11", "src12", "src13", "src14"),
}
DOMAIN_WEIGHTS = {"web": 0.40, "books": 0.25, "news": 0.20, "forums": 0.15}

LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def build_training_recipe() -> MixtureRecipe:
    """Build a recipe that samples 80% of the corpus tokens, weighted by domain and language.

    Sources are weighted equally, and each document is sampled at most twice.
    """
    domain_exprs = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    levels = (
        MixtureLevel(coalesce(*domain_exprs, lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    )
    return MixtureRecipe(levels, corpus_share=0.8, max_epochs=2)
